"""Column functions over JSON text: geocoder responses and document sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROVINCE_PATH = "$.regeocode.addressComponent.province"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_answer(status: Column | str, body: Column | str) -> Column:
    """Whether a reverse-geocoder response has status 200 and a JSON object whose ``regeocode`` is a non-empty object."""
    doc = F.try_parse_json(_col(body))
    regeocode_type = F.schema_of_variant(F.try_variant_get(doc, "$.regeocode", "variant"))
    found = (
        (_col(status) == 200)
        & F.schema_of_variant(doc).startswith("OBJECT<")
        & regeocode_type.startswith("OBJECT<")
        & (regeocode_type != "OBJECT<>")
    )
    return F.coalesce(found, F.lit(False))


def province_from_response(status: Column | str, body: Column | str) -> Column:
    """Province text of a reverse-geocoder response, or NULL.

    Only a status-200 JSON object whose ``regeocode`` is a non-empty object and
    whose ``regeocode.addressComponent.province`` is a JSON string yields a
    value; the string comes back as stored (``''`` included).  XML, error
    text, ``{}``, missing keys and non-string provinces such as ``[]`` give NULL.
    The body is parsed once into a VARIANT and probed for value types.
    """
    doc = F.try_parse_json(_col(body))
    province_type = F.schema_of_variant(F.try_variant_get(doc, PROVINCE_PATH, "variant"))
    return F.when(
        has_answer(status, body) & (province_type == "STRING"),
        F.try_variant_get(doc, PROVINCE_PATH, "string"),
    )


def json_field_text(source: Column | str, field: str) -> Column:
    """A top-level field of a JSON object as text: strings as stored, numbers as
    their decimal text; NULL when the field is absent or JSON null."""
    return F.get_json_object(_col(source), f"$.{field}")
