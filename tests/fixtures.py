"""Small inputs built by the tests; the sale records are made up for the tests."""

import datetime as dt

from hearth.sales import LINES_SCHEMA, SALES_COLUMNS

# Eight register lines: a bad price (A4), a bad date (A5), an empty locality (A3),
# a comma inside a field (A2), the cap itself (A6), a rare type and empty optional
# fields (A7) and a NaN price (A8).
CSV_LINES = [
    '"{A1}","100000","1995-03-31 00:00","AA1 1AA","D","N","F","1","","HIGH ST","OLDTOWN","ALPHA","NORTH","SHIRE","A","A"',
    '"{A2}","60000","1995-04-01 00:00","AA1 1AB","F","Y","L","MILL HOUSE, 2","FLAT 3","MILL LN","OLDTOWN","ALPHA","NORTH","SHIRE","A","A"',
    '"{A3}","80000","1995-04-02 00:00","AA1 1AC","S","N","F","3","","HIGH ST","","ALPHA","NORTH","SHIRE","A","A"',
    '"{A4}","abc","1995-04-03 00:00","AA1 1AD","T","N","F","4","","HIGH ST","OLDTOWN","ALPHA","NORTH","SHIRE","A","A"',
    '"{A5}","70000","not a date","AA1 1AE","T","N","F","5","","HIGH ST","OLDTOWN","ALPHA","NORTH","SHIRE","A","A"',
    '"{A6}","1000000","1995-05-01 00:00","BB2 2BA","O","N","F","","","LOW RD","NEWTOWN","BETA","SOUTH","VALE","B","A"',
    '"{A7}","1000001","1995-05-02 00:00","BB2 2BB","X","N","U","7","","LOW RD","NEWTOWN","BETA","SOUTH","VALE","",""',
    '"{A8}","NaN","1995-05-03 00:00","BB2 2BC","D","N","F","8","","LOW RD","NEWTOWN","BETA","SOUTH","VALE","A","A"',
]


def lines_frame(spark, lines, file_name="pp-extract-000000000001.csv", landed="2020-01-01 00:00:00"):
    t = dt.datetime.fromisoformat(landed).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(file_name, i + 1, line, t) for i, line in enumerate(lines)], LINES_SCHEMA)


def sale(tid, price=100.0, date="2001-01-01", **other):
    """A made-up sale; columns not given have plain values."""
    values = dict(transaction_id=tid, price=price, date=dt.datetime.fromisoformat(date), postcode="AA1 1AA", property_type="D",
                  new_property="N", duration="F", PAON="1", SAON=None, street="S", locality="L", town="T", district="D",
                  county="C", ppd="A", record_status="A") | other
    return tuple(values[c] for c in SALES_COLUMNS)
