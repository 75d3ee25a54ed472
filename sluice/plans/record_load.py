"""Loads of XML records of any type into a raw table, and their upgrade to a newer record schema.

A record type is a tag, an XSD and the columns it is parsed into. Records that fail the XSD are kept
as text in a quarantine table, partitioned by the schema they failed. When a newer schema comes, the
raw table gains its columns and the quarantined records are tried again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.names import col
from sluice.session import work_dir
from sluice.sources import xml
from sluice.sources.tables import (
    SET_ASIDE,
    TableSpec,
    append,
    append_commit,
    aside_spec,
    create,
    create_raw,
    read,
    read_source,
    set_aside,
    stage,
    version_for_batch,
)

FAILED = "failed_schema"
QUARANTINE = schemas._struct(
    ("path", schemas.S), ("position", T.IntegerType()), (xml.CORRUPT, schemas.S), (FAILED, schemas.S)
)


@dataclass(frozen=True)
class RecordType:
    """A version of a record type: its name, tag, XSD text and parsed columns."""

    name: str
    tag: str
    xsd: str
    columns: T.StructType

    def raw_table(self, location: str) -> TableSpec:
        """The raw table of such records: their columns and those of the change feed."""
        change = [schemas.CHANGE_FEED[c] for c in schemas.CHANGE_COLUMNS]
        return TableSpec(f"raw_{self.tag.lower()}", T.StructType([*self.columns.fields, *change]), location, ("_commit_version",))


def quarantine_table(location: str) -> TableSpec:
    return TableSpec("record_quarantine", QUARANTINE, location, (FAILED,))


def load_records(spark: SparkSession, records: DataFrame, kind: RecordType, raw: TableSpec, quarantine: TableSpec, work: str) -> int:
    """Append valid records to the raw table as one commit, the others to the quarantine; return the commit.

    ``records`` has ``path``, ``position`` and ``record``. They are validated once and stored.
    """
    checked = xml.validate_records(records, xml.ship_xsd(spark, kind.xsd), schema=kind.columns)
    checked = stage(spark, checked.drop("record"), f"{work}/checked")
    version, _ = append_commit(spark, checked.where("valid").select(*map(col, kind.columns.fieldNames())), raw)
    append(checked.where("NOT valid").select("path", "position", xml.CORRUPT, F.lit(kind.name).alias(FAILED)), quarantine)
    return version


def upgrade_records(
    spark: SparkSession, kind: RecordType, raw: TableSpec, quarantine: TableSpec, recovered: TableSpec, run: str, work: str
) -> int | None:
    """Load the quarantined records that conform to ``kind`` and take them out of the quarantine.

    ``raw`` is the table with the columns of ``kind``; rows from before hold NULL in new ones. The records
    move to ``recovered`` as text and are a commit of their own, which is returned; None if there are
    none. A run cut short is done again under the same name ``run`` and writes the same commit; every
    other upgrade needs a name of its own.
    """
    xsd_name = xml.ship_xsd(spark, kind.xsd)
    passes = xml.parse_record(F.col(xml.CORRUPT), kind.columns, xsd_name)[xml.CORRUPT].isNull()
    set_aside(spark, quarantine, lambda rows: rows.withColumn("leaves", passes), recovered, run, f"{work}/upgrade/{run}")
    texts = read(spark, recovered).where(F.col(SET_ASIDE) == run)
    if texts.isEmpty():
        return None
    parsed = texts.select(xml.parse_record(F.col(xml.CORRUPT), kind.columns, xsd_name).alias("r")).select("r.*").drop(xml.CORRUPT)
    version, _ = append_commit(spark, parsed, raw, version=version_for_batch(spark, raw, run, 0), batch_id=0, writer=run)
    return version


def _customer_type(spark: SparkSession, source_dir: str, name: str, columns: T.StructType) -> RecordType:
    return RecordType(name, "Customer", xml.record_schema_xsd(read_source(spark, source_dir, "record_schemas"), name), columns)


def raw_schema_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer table after its move to the schema that allows a fax number.

    ``recovered`` marks records that were in quarantine until then.
    """
    work = work_dir(spark, "raw_schema_upgrade")
    with_fax = T.StructType(sorted([*schemas.RAW.fields, T.StructField("Fax", schemas.S)], key=lambda f: (f.name == "_CustomerID", f.name)))
    old, new = (_customer_type(spark, source_dir, *v) for v in (("customer_v1", schemas.RAW), ("customer_v2", with_fax)))
    raw = create_raw(spark, old.raw_table(f"{work}/raw"))
    quarantine = create(spark, quarantine_table(f"{work}/quarantine"))
    files = read_source(spark, source_dir, "xml_files").select("path", "body")
    load_records(spark, xml.split_records(files, spread=xml.record_partitions(spark, files)), old, raw, quarantine, work)

    raw = new.raw_table(raw.location)
    recovered = create(spark, aside_spec(quarantine, f"{work}/recovered"))
    version = upgrade_records(spark, new, raw, quarantine, recovered, f"upgrade-to-{new.name}", work)
    came_late = F.lit(False) if version is None else F.col("_commit_version") == version
    return read(spark, raw).select(*with_fax.fieldNames(), came_late.alias("recovered"))


# ---------------------------------------------------------------------------------------------
# Customer profiles as XML.

PROFILE = RecordType(
    "profile_v1",
    "Profile",
    """<?xml version="1.0" encoding="UTF-8"?>
<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:element name="Profile">
    <xs:complexType>
      <xs:sequence>
        <xs:element name="Name" type="xs:string"/>
        <xs:element name="Age" type="xs:unsignedByte" minOccurs="0"/>
        <xs:element name="Gender" minOccurs="0">
          <xs:simpleType>
            <xs:restriction base="xs:string">
              <xs:enumeration value="F"/>
              <xs:enumeration value="M"/>
              <xs:enumeration value="X"/>
            </xs:restriction>
          </xs:simpleType>
        </xs:element>
        <xs:element name="Phone" minOccurs="0" maxOccurs="unbounded">
          <xs:complexType>
            <xs:sequence>
              <xs:element name="Type" type="xs:string" minOccurs="0"/>
              <xs:element name="Number" type="xs:string"/>
            </xs:sequence>
          </xs:complexType>
        </xs:element>
      </xs:sequence>
      <xs:attribute name="ProfileID" type="xs:long" use="required"/>
    </xs:complexType>
  </xs:element>
</xs:schema>
""",
    schemas._struct(
        ("_ProfileID", schemas.L), ("Name", schemas.S), ("Age", T.IntegerType()), ("Gender", schemas.S),
        ("Phone", T.ArrayType(schemas._struct(("Number", schemas.S), ("Type", schemas.S)))),
    ),
)


def _escaped(value: Column, signs: dict[str, str]) -> Column:
    text = value.cast("string")
    for sign, entity in signs.items():
        text = F.replace(text, F.lit(sign), F.lit(entity))
    return text


def element(tag: str, value: Column) -> Column:
    """An XML element with a text, or no text at all where the value is NULL.

    A carriage return is written as a reference, as a parser would turn it into a line feed.
    """
    text = _escaped(value, {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"})
    return F.coalesce(F.concat(F.lit(f"<{tag}>"), text, F.lit(f"</{tag}>")), F.lit(""))


def attribute(name: str, value: Column) -> Column:
    """An XML attribute after a space, or no text where the value is NULL.

    A parser would turn any white space but a plain space into one, so it is written as references.
    """
    text = _escaped(value, {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"})
    return F.coalesce(F.concat(F.lit(f' {name}="'), text, F.lit('"')), F.lit(""))


def profile_xml(profiles: DataFrame) -> DataFrame:
    """Each profile as the text of one ``Profile`` record."""
    phone = lambda p: F.concat(F.lit("<Phone>"), element("Type", p["type"]), element("Number", p["number"]), F.lit("</Phone>"))
    phones = F.coalesce(F.array_join(F.transform("phone_numbers", phone), ""), F.lit(""))
    start = F.concat(F.lit('<Profile ProfileID="'), F.col("profile_id").cast("string"), F.lit('">'))
    parts = [element("Name", F.col("name")), element("Age", F.col("details.age")), element("Gender", F.col("details.gender"))]
    return profiles.select(F.concat(F.coalesce(start, F.lit("<Profile>")), *parts, phones, F.lit("</Profile>")).alias("value"))


def profile_xml_to_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the profiles as XML files, then validate and load them like any landed record type."""
    work = work_dir(spark, "profile_xml_to_raw")
    profile_xml(read_source(spark, source_dir, "customer_profiles")).write.text(f"{work}/landed")
    raw = create_raw(spark, PROFILE.raw_table(f"{work}/raw"))
    quarantine = create(spark, quarantine_table(f"{work}/quarantine"))
    load_records(spark, xml.read_records(spark, f"{work}/landed", PROFILE.tag), PROFILE, raw, quarantine, work)
    return read(spark, raw).select(*PROFILE.columns.fieldNames())
