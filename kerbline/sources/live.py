"""Output tables of the live streams and the per-batch partial aggregates they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.schemas import HOUR
from kerbline.sources.lake import Lake
from kerbline.sources.tables import Table

REPORT_HOUR = ("day", "hour")

_VEHICLES = (
    "prefixo string, ts_local timestamp_ntz, cod_linha string, sentido bigint, "
    "lat double, lon double, n_reports bigint, shard int"
)
_FIXES = "prefixo string, ts_local timestamp_ntz, lat double, lon double"
_SLIDE_COUNTS = (
    "slide timestamp_ntz, cod_linha string, prefixo string, n_reports bigint"
)
_WINDOWS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, cod_linha string, "
    "frota_ativa bigint, qtd_registros bigint"
)
_SESSIONS = "prefixo string, start_local timestamp_ntz, end_local timestamp_ntz, n_reports bigint"
_TERMINAL_COUNTS = "stop_id string, window_start timestamp_ntz, prefixo string, cod_linha string, n_reports bigint"
_TERMINALS = (
    "stop_id string, window_start timestamp_ntz, n_vehicles bigint, n_lines bigint, "
    "n_reports bigint"
)
_ARRIVALS = (
    "stop_id string, cod_linha string, sentido bigint, expected_local timestamp_ntz, "
    "prefixo string, n_buses bigint"
)
_VEHICLE_PRESENCE = (
    "dt string, hh string, cod_linha string, sentido bigint, prefixo string"
)
_ALERTS = "dt string, hh string, cod_linha string, sentido bigint, qtd_viagens_planejadas bigint"


class LiveTables:
    """A lake's live table definitions. ``day`` and ``hour`` refer to the reports' event time."""

    def __init__(self, lake: Lake) -> None:
        def make_table(
            name: str, schema: str, partition_by: tuple[str, ...] = REPORT_HOUR
        ) -> Table:
            schema += ", day date, hour int" if "hour" in partition_by else ""
            return Table(
                lake.spark, f"{lake.silver_root}_ao_vivo/{name}", schema, partition_by
            )

        def make_partials_table(
            name: str, schema: str, partition_by: tuple[str, ...] = REPORT_HOUR
        ) -> Table:
            return make_table(
                f"parciais/{name}", f"{schema}, batch bigint", (*partition_by, "batch")
            )

        self.vehicles = make_table("veiculos", _VEHICLES, ("shard",))
        self.arrivals = make_table("proximas_chegadas", _ARRIVALS, ())
        self.fixes = make_table("posicoes_distintas", _FIXES)
        self.slide_tally = make_partials_table("frota_janela", _SLIDE_COUNTS)
        self.windows = make_table("frota_janela", _WINDOWS)
        self.session_tally = make_partials_table("sessoes", _SESSIONS)
        self.hourly_sessions = make_table("sessoes", _SESSIONS)
        self.terminal_tally = make_partials_table("terminais", _TERMINAL_COUNTS)
        self.terminals = make_table("terminais", _TERMINALS)
        self.presence_tally = make_partials_table("alertas", _VEHICLE_PRESENCE, HOUR)
        self.alerts = make_table("alertas", _ALERTS, HOUR)


def read_live(table: Table) -> DataFrame:
    """Read a live table, dropping the columns used only for partitioning."""
    return table.read_or_empty().drop("shard", *REPORT_HOUR)
