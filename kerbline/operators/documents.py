"""Parse raw snapshot documents into vehicle position rows.

A snapshot holds a feed's entire fleet at one poll: a list ``l`` of lines and directions, each with
a list ``vs`` of vehicles. Each document is accepted or rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import paths
from kerbline.functions.clock import seconds_between
from kerbline.functions.json_text import is_json_value, parse_object
from kerbline.functions.rows import evaluate_once

STATUSES = (
    "not_json",
    "blank",
    "invalid",
    "wrong_type",
    "misplaced",
    "no_vehicles",
    "ok",
)

_SNAPSHOT_SCHEMA_TEMPLATE = """
    hr {text},
    l array<struct<
        c {text}, sl bigint, lt0 {text}, lt1 {text},
        vs array<struct<p {text}, a boolean, ta {text}, py double, px double>>
    >>
"""

# Matches the start of an array, object, boolean or float that Spark has coerced to a string.
_JSON_LITERAL_PATTERN = r'^(?:[\[{"]|true|false|-?\d++[.eE])'

# A text field may hold a string, null or an integer. Integers beyond bigint are typed as decimals.
_TEXT_TYPES = [
    "STRING",
    "VOID",
    "BIGINT",
    *[f"DECIMAL({digits},0)" for digits in range(19, 39)],
]

_BLANK_PATTERN = r"(?i)^[ \t\r\n]*+(?:null)?[ \t\r\n]*+\z"


def with_path_partitions(documents: DataFrame) -> DataFrame:
    """Add the ``dt`` and ``hh`` partition columns parsed from ``file_path``."""
    return documents.withColumns(paths.extract_path_partitions(F.col("file_path")))


def drop_unpartitioned(documents: DataFrame) -> DataFrame:
    """Drop documents that are not in an hourly partition."""
    return documents.dropna(subset=list(schemas.HOUR))


def parse_valid_snapshots(documents: DataFrame) -> DataFrame:
    """Parse ``.json`` documents into ``snapshot``, keeping only those that match the schema."""
    return (
        documents.filter(paths.is_json_path(F.col("file_path")))
        .withColumn("snapshot", evaluate_once(_parse_payload()))
        .filter(F.col("snapshot").isNotNull())
    )


def flatten_positions(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per vehicle entry, without trimming, validation or deduplication."""
    lines = snapshots.select(*schemas.HOUR, "snapshot.hr", F.inline("snapshot.l"))
    vehicles = lines.withColumn("vehicle", F.explode("vs")).filter(
        F.col("vehicle").isNotNull()
    )
    return vehicles.select(
        *schemas.HOUR,
        "hr",
        F.col("c").alias("cod_linha"),
        F.col("lt0").alias("letreiro_origem"),
        F.col("lt1").alias("letreiro_destino"),
        F.col("sl").alias("sentido"),
        F.col("vehicle.p").alias("prefixo"),
        F.col("vehicle.a").alias("acessivel"),
        F.col("vehicle.ta").alias("ts_posicao"),
        F.col("vehicle.py").alias("lat"),
        F.col("vehicle.px").alias("lon"),
    )


def extract_positions(documents: DataFrame) -> DataFrame:
    """Extract vehicle positions, skipping invalid or unpartitioned documents."""
    return flatten_positions(
        parse_valid_snapshots(drop_unpartitioned(with_path_partitions(documents)))
    )


def triage(documents: DataFrame) -> DataFrame:
    """Add each document's ``status``, its parsed ``snapshot`` and the ``n_positions`` it yields.

    The status is the first of ``STATUSES`` that applies. Only documents that fail the typed parse
    are parsed again, to distinguish malformed JSON from a schema mismatch.
    """
    payload = F.col("payload")
    snapshot = F.col("snapshot")
    n_vehicles = _count_vehicles(snapshot)
    is_json_file = paths.is_json_path(F.col("file_path"))
    parse_failure_reason = (
        F.when(payload.isNull() | payload.rlike(_BLANK_PATTERN), "blank")
        .when(is_json_value(payload), "wrong_type")
        .otherwise("invalid")
    )
    status = (
        F.when(~is_json_file, "not_json")
        .when(snapshot.isNull(), parse_failure_reason)
        .when(F.isnull("dt") | F.isnull("hh"), "misplaced")
        .when(n_vehicles > 0, "ok")
        .otherwise("no_vehicles")
    )
    n_positions = F.when(F.col("status") == "ok", n_vehicles).otherwise(0)
    return (
        with_path_partitions(documents)
        .withColumn("snapshot", evaluate_once(F.when(is_json_file, _parse_payload())))
        .withColumn("status", evaluate_once(status))
        .withColumn("n_positions", n_positions)
    )


def status_counts() -> dict[str, Column]:
    """Return aggregate expressions that count documents per status in :func:`triage` output."""
    return {status: F.count_if(F.col("status") == status) for status in STATUSES}


def build_hourly_manifest(documents: DataFrame) -> DataFrame:
    """Aggregate document, byte and position counts per hourly partition."""
    return (
        triage(documents)
        .groupBy(*schemas.HOUR)
        .agg(
            F.count("*").alias("n_documents"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
            F.max("modified_at").alias("newest_modified"),
            F.sum("n_positions").alias("n_positions"),
        )
    )


def snapshot_catalog(documents: DataFrame) -> DataFrame:
    """List the hour, feed, size and arrival delay of each document with a valid snapshot path."""
    path = F.col("file_path")
    collected_at = paths.parse_snapshot_time(path)
    return with_path_partitions(documents.filter(paths.is_snapshot_path(path))).select(
        "file_path",
        *schemas.HOUR,
        "modified_at",
        F.octet_length("payload").cast("bigint").alias("size_bytes"),
        F.when(collected_at.isNotNull(), paths.parse_snapshot_feed(path)).alias("feed"),
        collected_at.alias("collected_at"),
        F.floor(seconds_between(collected_at, F.col("modified_at")))
        .cast("bigint")
        .alias("delay_s"),
    )


def get_latest_snapshot(documents: DataFrame) -> DataFrame:
    """Return the most recently modified document with a valid snapshot path.

    Ties are broken by descending path. The payload is not validated, so it may be blank or
    malformed.
    """
    candidates = documents.filter(paths.is_snapshot_path(F.col("file_path")))
    return candidates.orderBy(F.desc("modified_at"), F.desc("file_path")).limit(1)


@cache
def _parse_payload() -> Column:
    """Parse the ``payload`` column, returning null unless every field has the expected type.

    Spark coerces any JSON value to a string, so ``1.5`` and ``"1.5"`` are indistinguishable. The
    rare documents with such ambiguous values are parsed again as variants, which preserve the
    original JSON type.
    """
    payload = F.col("payload")
    as_variants = F.array(
        parse_object(payload, _SNAPSHOT_SCHEMA_TEMPLATE.format(text="variant"))
    )

    def has_type_mismatch(snapshot: Column) -> Column:
        return _any_text_field_matches(
            snapshot, lambda v: ~F.schema_of_variant(v).isin(_TEXT_TYPES)
        )

    def is_well_typed(snapshot: Column) -> Column:
        is_ambiguous = _any_text_field_matches(
            snapshot, lambda text: text.rlike(_JSON_LITERAL_PATTERN)
        )
        return ~(is_ambiguous & F.exists(as_variants, has_type_mismatch))

    as_strings = F.array(
        parse_object(payload, _SNAPSHOT_SCHEMA_TEMPLATE.format(text="string"))
    )
    return F.get(F.filter(as_strings, is_well_typed), 0)


def _any_text_field_matches(
    snapshot: Column, predicate: Callable[[Column], Column]
) -> Column:
    def line_matches(line: Column) -> Column:
        any_vehicle_matches = F.exists(
            line["vs"],
            lambda vehicle: predicate(vehicle["p"]) | predicate(vehicle["ta"]),
        )
        return (
            predicate(line["c"])
            | predicate(line["lt0"])
            | predicate(line["lt1"])
            | any_vehicle_matches
        )

    return (
        predicate(snapshot["hr"]) | F.exists(snapshot["l"], line_matches)
    ).eqNullSafe(True)


def _count_vehicles(snapshot: Column) -> Column:
    def add_line_vehicles(acc: Column, line: Column) -> Column:
        return acc + F.coalesce(F.array_size(F.array_compact(line["vs"])), F.lit(0))

    return F.aggregate(snapshot["l"], F.lit(0).cast("bigint"), add_line_vehicles)
