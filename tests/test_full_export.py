"""Full exports: texts that are hard to carry through XML, and exports that are refused. All rows are made up."""

import pytest

from sluice import schemas
from sluice.plans import full_export as fe
from sluice.plans.customer_load import RUN_TS, processed_spec
from sluice.sources.tables import append, create, read

HARD = [
    (" A & <b>\"'</b> ]]> é \U0001f600 ", "", "  ", ("1\r\n2", None, "", 7, "\t"), "</Customer>", "A"),
    (None, None, None, None, None, " b\"\t\n\r<&>' "),
    ("a\x07b￿c", "</Customers>", None, (None, None, None, None, None), "x", "c"),
]


@pytest.fixture
def table(spark, tmp_path):
    spec = create(spark, processed_spec(str(tmp_path / "processed")))
    row = lambda key, date, name: {"_CustomerID": key, "Date": date, "CompanyName": name}
    rows = [row("c", "2026-01-01", "abc"), row("gone", "2026-01-02", "x"), row(None, "2026-01-03", "x"), row("A", "2026-01-03", "old")]
    append(spark.createDataFrame(rows, "_CustomerID string, Date string, CompanyName string"), spec)
    return spec


def test_texts_survive_and_others_are_removed(spark, tmp_path, table):
    fe.write_export(spark.createDataFrame(HARD, schemas.RAW).repartition(3), str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("part-*"))) == 1
    fe.sync_with_export(spark, str(tmp_path / "export"), table, RUN_TS, str(tmp_path / "work"))
    got = {r["_CustomerID"]: r for r in read(spark, table).collect()}
    assert got.keys() == {r[5] for r in HARD}
    for company, contact, title, address, phone, key in HARD:
        row = got[key]
        assert row["CompanyName"] == ("abc" if key == "c" else company)
        assert (row["ContactName"], row["ContactTitle"], row["Phone"]) == (contact, title, phone)
        assert tuple(row[f"FullAddress_{f}"] for f in schemas.ADDRESS_FIELDS) == (address or (None,) * 5)
    assert [got[r[5]]["Date"] for r in HARD] == ["2026-01-03", "2026-04-01", "2026-01-01"]
    # The same export again changes nothing.
    assert fe.sync_with_export(spark, str(tmp_path / "export"), table, RUN_TS, str(tmp_path / "again")) == []


@pytest.mark.parametrize("text", [
    "<Customers>\n<Customer CustomerID=\"A\"></Customer>\n",
    "<Customers>\n<Customer CustomerID=\"A\"></Customer>\n<Customer CustomerID=\"B\"><Phone>1",
    "<Customers>\n<Customer CustomerID=\"A\"></Customer>\n<Customer></Customer>\n</Customers>",
    "<Customers>\n<Customer CustomerID=\"A\"></Customer>\n<Customer CustomerID=\"A\"></Customer>\n</Customers>",
])
def test_a_bad_export_removes_nothing(spark, tmp_path, table, text):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "customers.xml").write_text(text)
    with pytest.raises(ValueError):
        fe.sync_with_export(spark, str(tmp_path / "export"), table, RUN_TS, str(tmp_path / "work"))
    assert read(spark, table).count() == 4
