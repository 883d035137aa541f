"""Declared schemas of the delivered files."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "double": T.DoubleType(), "boolean": T.BooleanType(),
          "timestamp_ntz": T.TimestampNTZType()}


def _struct(spec: str) -> T.StructType:
    """StructType from 'name type, name type' text, without needing a session."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


DIRECTORY_SCHEMA = _struct(
    "UNITID bigint, INSTNM string, IALIAS string, CITY string, STABBR string, WEBADDR string, "
    "SECTOR bigint, ICLEVEL bigint, CONTROL bigint, HLOFFER bigint, UGOFFER bigint, "
    "OPENPUBL bigint, LATITUDE double, LONGITUD double, survey_year bigint, "
    "loaded_at timestamp_ntz")

CHARGES_SCHEMA = _struct(
    "UNITID bigint, APPLFEEU double, PRMPGM bigint, TUITPL1 bigint, TUITPL2 bigint, "
    "TUITPL3 bigint, TUITION1 double, CHG2AY0 double, CHG2AY1 double, CHG2AY2 double, "
    "CHG2AY3 double, CHG4AY0 double, CHG4AY1 double, CHG4AY2 double, CHG4AY3 double, "
    "loaded_at timestamp_ntz")

PEPPERS_SCHEMA = _struct(
    "pepper_id bigint, name string, species string, origin string, min_shu bigint, "
    "max_shu bigint")

ROSTER_SCHEMA = _struct(
    "student_id bigint, first string, pets bigint, section string, enrolled_at timestamp_ntz")

FACT_PAGES_SCHEMA = _struct(
    "page_id bigint, url string, fetched_at timestamp_ntz, html string")

# Fields that must be present for a delivered line to be loaded.
DIRECTORY_REQUIRED = ["UNITID"]
CHARGES_REQUIRED = ["UNITID", "loaded_at"]
PEPPERS_REQUIRED = ["pepper_id"]
ROSTER_REQUIRED = ["student_id"]
