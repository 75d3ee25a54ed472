"""XML record splitting, parsing and XSD validation on records built here (all made up)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources import xml
from sluice.sources.tables import read_source


@pytest.fixture(scope="module")
def xsd(spark, data_dir):
    """The first version of the customer schema."""
    return xml.record_schema_xsd(read_source(spark, f"{data_dir}/sf0.001", "record_schemas"), "customer_v1")


def record(cid="C1", company="Acme", postal="12345", extra="", order=None, close="CompanyName"):
    attr = f' CustomerID="{cid}"' if cid is not None else ""
    parts = [
        f"<CompanyName>{company}</{close}>",
        "<ContactName>Pat</ContactName>",
        "<ContactTitle>Owner</ContactTitle>",
        "<Phone>555</Phone>",
        extra,
        f"<FullAddress><Address>1 Road</Address><City>Town</City><Region></Region>"
        f"<PostalCode>{postal}</PostalCode><Country>Land</Country></FullAddress>",
    ]
    if order:
        parts = [parts[i] for i in order]
    return f"<Customer{attr}>" + "".join(parts) + "</Customer>"


def files_df(spark, bodies):
    return spark.createDataFrame([(i + 1, f"f{i + 1}.xml", b) for i, b in enumerate(bodies)], "file_id long, path string, body string")


def wrap(*recs):
    return '<?xml version="1.0"?><Root><Customers>' + "\n".join(recs) + "</Customers></Root>"


def test_records_are_found_by_start_tag(spark):
    body = wrap(record("A"), record("B"))
    bare = "\n".join([record("C")])
    out = xml.split_records(files_df(spark, [body, bare, "<Root/>"]), keep_empty_files=True)
    rows = sorted((r["file_id"], r["position"]) for r in out.collect())
    assert rows == [(1, 1), (1, 2), (2, 1), (3, None)]
    texts = [r["record"] for r in out.where("file_id = 1").orderBy("position").collect()]
    assert texts[0] == record("A") and texts[1] == record("B")


def test_validation_cases(spark, xsd):
    xsd_name = xml.ship_xsd(spark, xsd)
    recs = [
        record("V1", company="  A &amp; B "),                     # valid, spaces and entity
        record("F1", extra="<Fax>1</Fax>"),                       # undeclared element
        record("O1", order=[1, 0, 2, 3, 4, 5]),                   # wrong order
        record(None),                                             # missing attribute
        record("N1", postal="-5"),                                # negative
        record("Z1", postal="01234"),                             # zero padded: valid
        record("X1", close="CompanyNam"),                         # ill-formed
        record("V2"),                                             # valid after a broken one
    ]
    out = xml.validate_records(xml.split_records(files_df(spark, [wrap(*recs)])), xsd_name)
    got = {r["position"]: r for r in out.collect()}
    assert [got[i]["valid"] for i in range(1, 9)] == [True, False, False, False, False, True, False, True]
    assert got[1]["CompanyName"] == "  A & B "
    assert got[1]["_CustomerID"] == "V1"
    assert got[6]["FullAddress"]["PostalCode"] == 1234
    assert got[6]["FullAddress"]["Region"] == ""
    assert got[7]["_corrupt_record"] == recs[6]
    assert got[2]["CompanyName"] is None and got[2]["_corrupt_record"] == recs[1]
    assert got[8]["_CustomerID"] == "V2"


def test_scan_without_validation_keeps_text(spark):
    recs = [record("A", postal="N12K", extra="<Fax>9</Fax>"), record("B", close="X"), record(None, order=[1, 0, 2, 3, 4, 5])]
    out = xml.scan_records(xml.split_records(files_df(spark, [wrap(*recs)])))
    rows = sorted(out.collect(), key=lambda r: r["position"])
    assert len(rows) == 2
    assert rows[0]["FullAddress"]["PostalCode"] == "N12K" and rows[0]["Fax"] == "9"
    assert rows[1]["_CustomerID"] is None and rows[1]["ContactName"] == "Pat"


def test_valid_plus_quarantined_is_all_records(spark, xsd):
    xsd_name = xml.ship_xsd(spark, xsd)
    bodies = [wrap(record("A"), record("B", extra="<Fax/>")), record("C"), wrap()]
    out = xml.validate_records(xml.split_records(files_df(spark, bodies)), xsd_name)
    counts = out.groupBy("valid").count().collect()
    assert sum(r["count"] for r in counts) == 3
    assert {r["valid"]: r["count"] for r in counts} == {True: 2, False: 1}


def test_unknown_schema_name_is_an_error(spark, xsd):
    df = spark.createDataFrame([("v1", "Customer", None, xsd)], "schema_name string, row_tag string, valid_from timestamp, xsd string")
    with pytest.raises(ValueError):
        xml.record_schema_xsd(df, "missing")
    assert xml.record_schema_xsd(df, "v1") == xsd
    assert df.select(F.lit(1)).count() == 1


def test_read_xml_files_from_a_folder(spark, xsd, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.xml").write_text(wrap(record("A1"), record("A2", extra="<Fax>1</Fax>")), encoding="utf-8")
    (folder / "b.xml").write_text(record("B1", company="Zürich &amp; Co"), encoding="utf-8")
    out = xml.read_xml(spark, str(folder), xsd=xsd)
    rows = {(r["path"].rsplit("/", 1)[-1], r["position"]): r for r in out.collect()}
    assert set(rows) == {("a.xml", 1), ("a.xml", 2), ("b.xml", 1)}
    assert rows[("a.xml", 1)]["valid"] and not rows[("a.xml", 2)]["valid"]
    assert rows[("b.xml", 1)]["CompanyName"] == "Zürich & Co"
    scanned = xml.read_xml(spark, str(folder))
    assert scanned.where("Fax = '1'").count() == 1 and scanned.count() == 3


def test_read_another_record_type_with_its_xsd(spark, tmp_path):
    xsd = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="Parcel"><xs:complexType>
      <xs:sequence><xs:element name="Grams" type="xs:int"/><xs:element name="City" type="xs:string"/></xs:sequence>
      <xs:attribute name="code" type="xs:string" use="required"/></xs:complexType></xs:element></xs:schema>"""
    (tmp_path / "parcels.xml").write_text(
        '<All><Parcel code="a"><Grams>250</Grams><City>Turku</City></Parcel>'
        '<Parcel code="b"><Grams>heavy</Grams><City>Oulu</City></Parcel></All>', encoding="utf-8")
    schema = T.StructType.fromDDL("_code string, Grams int, City string")
    out = xml.read_xml(spark, str(tmp_path), xsd=xsd, row_tag="Parcel", schema=schema).orderBy("position")
    assert [(r["_code"], r["Grams"], r["City"], r["valid"]) for r in out.collect()] == [
        ("a", 250, "Turku", True), (None, None, None, False)]


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    recs = [record(f"C{i}", company="Ü" * (i % 7), close="X" if i % 50 == 3 else "CompanyName") for i in range(3000)]
    recs[10] = recs[10].removesuffix("</Customer>")
    recs[20] = recs[20].replace("</Customer>", "</Customr>")
    (tmp_path / "big.xml").write_text(wrap(*recs), encoding="utf-8")
    (tmp_path / "bare.xml").write_text(record("B1") + record("B2"), encoding="utf-8")
    (tmp_path / "cut.xml").write_text(wrap(record("D1"), record("D2"))[:-60], encoding="utf-8")
    (tmp_path / "none.xml").write_text("<Root/>", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = xml.read_records(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path / "big.xml"), lineSep="</Customer>").rdd.getNumPartitions() > 4
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = xml.split_records(xml.read_files(spark, str(tmp_path))).select("path", "position", "record")
    assert rows == sorted(map(tuple, whole.collect())) and len(rows) == 3004
