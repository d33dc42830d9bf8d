"""Paths, partitioning and sort order of the data lake's tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbline import schemas
from kerbline.sources.bronze import Bronze
from kerbline.sources.gtfs import GtfsFeed
from kerbline.sources.latest import LatestSnapshot
from kerbline.sources.tables import Table

DEFAULT_NETWORK = "transit"


class Lake:
    """The bronze, silver and gold tables of one bus network under a root URI.

    ``network`` namespaces the paths so that several networks can share a root. ``gold_root``
    overrides the location of the published tables, for example to use a staging area.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        network: str = DEFAULT_NETWORK,
        gold_root: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.network = network
        self.silver_root = silver = f"{root}/silver/{network}"
        self.gold_root = gold = gold_root or f"{root}/gold/{network}"

        def make_hourly_table(path: str, schema: str) -> Table:
            return Table(
                spark, path, schema, schemas.HOUR, order_by=("cod_linha", "sentido")
            )

        self.poll_inbox = f"{root}/inbox/{network}/polls"
        self.bronze = Bronze(spark, f"{root}/bronze/{network}/posicao")
        self.archive = Bronze(spark, f"{root}/archive/{network}/posicao")
        self.quarantine = Table(spark, f"{root}/quarantine/{network}/posicao")
        self.triage = Table(spark, f"{root}/quarantine/{network}/triagem")
        self.gtfs = GtfsFeed(spark, f"{root}/reference/gtfs")

        self.positions = Table(
            spark, f"{silver}/posicao", schemas.POSITIONS, schemas.HOUR
        )
        self.summary = make_hourly_table(
            f"{silver}_refinado/resumo_linhas_horas", schemas.SUMMARY
        )
        self.sightings = Table(
            spark,
            f"{silver}_refinado/veiculos_linhas_horas",
            f"{schemas.SIGHTINGS}, batch bigint",
            (*schemas.HOUR, "batch"),
        )
        self.daily_profile_sums = Table(
            spark,
            f"{silver}_refinado/perfil_somas_diarias",
            schemas.DAILY_PROFILE_SUMS,
            ("month", "dt"),
        )
        self.profile_sums = Table(
            spark,
            f"{silver}_refinado/perfil_somas",
            schemas.MONTHLY_PROFILE_SUMS,
            ("month",),
        )
        self.merged_profile = Table(
            spark, f"{silver}_refinado/perfil_acumulado", schemas.MERGED_PROFILE
        )
        self.vehicle_registry = Table(
            spark, f"{silver}_refinado/cadastro_veiculos", schemas.VEHICLE_REGISTRY
        )
        self.registry_batches = Table(
            spark,
            f"{silver}_refinado/cadastro_veiculos_lotes",
            schemas.VEHICLE_REGISTRY,
            ("last_batch",),
        )
        self.fleet_sketches = Table(
            spark, f"{silver}_refinado/frota_diaria", schemas.FLEET_SKETCHES, ("dt",)
        )
        self.hour_findings = Table(spark, f"{silver}_refinado/conciliacao")
        self.sign_history = Table(spark, f"{silver}_refinado/historico_letreiros")

        self.routes = Table(spark, f"{silver}_gtfs/rotas_gtfs")
        self.planned_service = Table(
            spark, f"{silver}_gtfs/planejamento_linha_hora", order_by=schemas.PLAN_KEY
        )
        self.timetable_findings = Table(spark, f"{silver}_gtfs/inconsistencias")
        self.stops = Table(spark, f"{silver}_paradas/paradas_gtfs")
        self.stops_with_address = Table(spark, f"{silver}_paradas/paradas_com_endereco")

        self.active_fleet = make_hourly_table(
            f"{gold}/Frota_Ativa_Hora", schemas.ACTIVE_FLEET
        )
        self.telemetry_intensity = make_hourly_table(
            f"{gold}/Intensidade_Telemetria", schemas.TELEMETRY_INTENSITY
        )
        self.operational_coverage = make_hourly_table(
            f"{gold}/Cobertura_Operacional", schemas.OPERATIONAL_COVERAGE
        )
        self.period_profile = Table(
            spark,
            f"{gold}/Perfil_Operacao_Periodo",
            schemas.PERIOD_PROFILE,
            order_by=("cod_linha", "sentido", "tipo_dia", "periodo_dia"),
        )
        self.operated_timetable = Table(
            spark,
            f"{gold}/Horario_Realizado",
            schemas.OPERATED_TIMETABLE,
            ("service_date",),
        )
        self.latest = LatestSnapshot(spark, f"{gold}/Ultimo_JSON")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{self.network}/{stream_name}"
