"""Street address parsing for stored reverse geocoder responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.json_text import parse_object
from kerbline.functions.rows import empty_as_null

# Maps each address column to its geocoder keys, in order of preference.
ADDRESS_KEYS = {
    "endereco_logradouro": ("road", "pedestrian", "footway"),
    "endereco_bairro": ("suburb", "neighbourhood"),
    "endereco_cidade": ("city", "town", "village"),
    "endereco_uf": ("state",),
    "endereco_cep": ("postcode",),
}

NEIGHBOURHOOD_COLUMNS = ("endereco_uf", "endereco_cidade", "endereco_bairro")


def parse_address(response: Column) -> Column:
    """Parse the ``address`` object from a JSON response; return null if invalid or missing."""
    fields_ddl = ", ".join(
        f"{key} string" for keys in ADDRESS_KEYS.values() for key in keys
    )
    return parse_object(response, f"address struct<{fields_ddl}>")["address"]


def extract_address_fields(address: Column) -> dict[str, Column]:
    """Coalesce the keys of each address column, skipping empty strings except in the last key."""
    return {
        name: F.coalesce(
            *[empty_as_null(address[key]) for key in preferred], address[fallback]
        )
        for name, (*preferred, fallback) in ADDRESS_KEYS.items()
    }
