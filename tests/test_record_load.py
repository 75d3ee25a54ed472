"""XML records of other types and newer schemas, with texts that are hard to carry through XML."""

from collections import Counter

from sluice import schemas
from sluice.plans import record_load as rl
from sluice.sources import xml
from sluice.sources.tables import aside_spec, create, create_raw, read, read_source

from tests.compare import spark_rows


def test_upgrade_loads_what_the_newer_schema_allows(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = rl.raw_schema_upgrade(spark, source)
    columns = [c for c in got.columns if c != "recovered"]
    xsd = xml.record_schema_xsd(read_source(spark, source, "record_schemas"), "customer_v2")
    records = xml.split_records(read_source(spark, source, "xml_files").select("path", "body"))
    checked = xml.validate_records(records, xml.ship_xsd(spark, xsd), schema=got.select(columns).schema)
    assert Counter(spark_rows(got.select(columns))) == Counter(spark_rows(checked.where("valid").select(columns)))
    # The older schema refuses a fax number, so exactly the records with one came late.
    assert got.where("recovered != (Fax IS NOT NULL)").isEmpty() and not got.where("recovered").isEmpty()


# Made-up profiles.
PROFILES = [
    (1, " A & <b>\"'</b> ]]> é \U0001f600 ", (0, "F", None), [("home", "1"), (None, ""), ("", " \t ")]),
    (2, "", (255, "X", None), []),
    (3, "a\rb\r\nc\n", None, None),
    (4, "  ", (None, None, None), None),
    (5, "</Profile><Profile ProfileID=\"9\"><Name>x</Name></Profile>", None, None),
    (6, None, None, None),
    (7, "too old", (256, "M", None), None),
    (8, "other letter", (1, "f", None), None),
    (9, "space", (1, "F ", None), None),
    (10, "an empty phone", None, [("home", "1"), None]),
    (11, "no number", None, [("home", None)]),
    (12, "bell \x07", None, None),
    (13, "no character ￿", None, None),
    (None, "no id", None, None),
]
CONFORM = 5


def test_profiles_come_back_exactly(spark, tmp_path):
    schema = schemas.PROFILES
    rows = [(i, None, name, details, phones, None, None, None) for i, name, details, phones in PROFILES]
    rl.profile_xml(spark.createDataFrame(rows, schema).repartition(2)).write.text(str(tmp_path / "landed"))
    raw = create_raw(spark, rl.PROFILE.raw_table(str(tmp_path / "raw")))
    quarantine = create(spark, rl.quarantine_table(str(tmp_path / "quarantine")))
    records = xml.read_records(spark, str(tmp_path / "landed"), "Profile")
    rl.load_records(spark, records, rl.PROFILE, raw, quarantine, str(tmp_path / "work"))
    got = {r["_ProfileID"]: r for r in read(spark, raw).collect()}
    assert sorted(got) == list(range(1, CONFORM + 1))
    for key, name, details, phones in PROFILES[:CONFORM]:
        age, gender, _ = details or (None, None, None)
        row = got[key]
        assert (row["Name"], row["Age"], row["Gender"]) == (name, age, gender)
        assert [(p["Type"], p["Number"]) for p in row["Phone"] or []] == (phones or [])
        assert row["Phone"] is None or phones
    assert read(spark, quarantine).count() == len(PROFILES) - CONFORM


def test_an_upgrade_done_again_changes_nothing(spark, tmp_path):
    place = lambda name: str(tmp_path / name)
    raw = create_raw(spark, rl.PROFILE.raw_table(place("raw")))
    quarantine = create(spark, rl.quarantine_table(place("quarantine")))
    recovered = create(spark, aside_spec(quarantine, place("recovered")))
    old = rl.RecordType("profile_v0", "Profile", rl.PROFILE.xsd.replace('<xs:enumeration value="X"/>', ""), rl.PROFILE.columns)
    for load, ids in enumerate(((1, 2), (3,))):
        rows = [("f", i, f'<Profile ProfileID="{i}"><Name>n</Name><Gender>{g}</Gender></Profile>') for i, g in zip(ids, "XQ")]
        rl.load_records(spark, spark.createDataFrame(rows, "path string, position int, record string"), old, raw, quarantine, place(f"load{load}"))
        for attempt in range(2):
            rl.upgrade_records(spark, rl.PROFILE, raw, quarantine, recovered, f"run{load}", place(f"work{load}{attempt}"))
            assert sorted(r[0] for r in read(spark, raw).select("_ProfileID").collect()) == [1, 3][: load + 1]
            assert [r[0] for r in read(spark, quarantine).select("position").collect()] == [2]
