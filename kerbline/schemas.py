"""Schema and key definitions for the persisted tables.

Column names and labels are in Portuguese to match the source feed and the downstream dashboards.
"""

HOUR = ("dt", "hh")
LINE_DIRECTION = ("cod_linha", "sentido")

# One row per raw collector file, regardless of content. Landed polls also have source metadata.
DOCUMENTS = "file_path string, modified_at timestamp_ntz, payload string"
PACKED_DOCUMENTS = f"{DOCUMENTS}, poll_id bigint, feed string"

POLLS = (
    "poll_id bigint, feed string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "http_status bigint, payload string"
)

POSITIONS = (
    "dt string, hh string, hr string, cod_linha string, letreiro_origem string, "
    "letreiro_destino string, sentido bigint, prefixo string, acessivel boolean, "
    "ts_posicao string, lat double, lon double"
)

SUMMARY_KEY = (
    *HOUR,
    "cod_linha",
    "letreiro_origem",
    "letreiro_destino",
    "sentido",
    "dia_semana",
    "tipo_dia",
    "periodo_dia",
)
SUMMARY = (
    "dt string, hh string, cod_linha string, letreiro_origem string, letreiro_destino string, "
    "sentido bigint, dia_semana string, tipo_dia string, periodo_dia string, "
    "qtd_veiculos_distintos bigint, qtd_registros bigint, "
    "primeira_posicao_local timestamp_ntz, ultima_posicao_local timestamp_ntz"
)

# Partial aggregates for the summary, kept at vehicle grain so that batches can still be merged.
SIGHTINGS = (
    "dt string, hh string, cod_linha string, letreiro_origem string, letreiro_destino string, "
    "sentido bigint, weekday int, prefixo string, n_records bigint, "
    "first_local timestamp_ntz, last_local timestamp_ntz"
)

LINE_SIGNS = (*LINE_DIRECTION, "letreiro_origem", "letreiro_destino")
_LINE_SIGNS = (
    "cod_linha string, sentido bigint, letreiro_origem string, letreiro_destino string"
)

INDICATOR_KEY = (*HOUR, *LINE_SIGNS, "dia_semana", "tipo_dia", "periodo_dia")
ACTIVE_FLEET = (
    f"dt string, hh string, {_LINE_SIGNS}, dia_semana string, tipo_dia string, "
    "periodo_dia string, frota_ativa bigint"
)
TELEMETRY_INTENSITY = (
    f"{ACTIVE_FLEET}, qtd_registros bigint, registros_por_veiculo double"
)
OPERATIONAL_COVERAGE = f"{ACTIVE_FLEET}, duracao_operacao_min bigint"

PROFILE_KEY = (*LINE_SIGNS, "tipo_dia", "periodo_dia")
PERIOD_PROFILE = (
    f"{_LINE_SIGNS}, tipo_dia string, periodo_dia string, "
    "frota_media double, intensidade_media double, duracao_media_min double"
)
MONTHLY_PROFILE_SUMS = (
    f"{_LINE_SIGNS}, tipo_dia string, periodo_dia string, month string, "
    "sum_frota_ativa double, sum_registros_por_veiculo double, sum_duracao_operacao_min double, "
    "n_frota_ativa bigint, n_registros_por_veiculo bigint, n_duracao_operacao_min bigint"
)
DAILY_PROFILE_SUMS = f"{MONTHLY_PROFILE_SUMS}, dt string"

# Upserted tables track the first and last batch that contributed to each row.
_BATCH_RANGE = "first_batch bigint, last_batch bigint"
MERGED_PROFILE = f"{PERIOD_PROFILE}, n_hours bigint, {_BATCH_RANGE}"
VEHICLE_REGISTRY = (
    "prefixo string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_reports bigint, "
    f"cod_linha string, sentido bigint, acessivel boolean, {_BATCH_RANGE}"
)

FLEET_SKETCHES = "dt string, cod_linha string, vehicles binary, reports binary, qtd_registros bigint, date date"

OPERATED_TIMETABLE = (
    "service_date date, trip_id string, call_no bigint, stop_id string, route_id string, "
    "prefixo string, scheduled_local timestamp_ntz, actual_local timestamp_ntz, source string, "
    "delay_s bigint"
)

LATEST_SOURCE = "file_path string, dt string, hh string, modified_at timestamp_ntz"

GAZETTEER = "place_id bigint, lat double, lon double, response string"

# The columns of each GTFS file that the analyses use.
GTFS = {
    "routes": "route_id string, route_short_name string, route_long_name string, route_type bigint",
    "stops": (
        "stop_id string, stop_lat string, stop_lon string, location_type bigint, "
        "parent_station string"
    ),
    "trips": "trip_id string, route_id string, service_id string, direction_id bigint",
    "stop_times": "trip_id string, departure_time string, stop_id string, stop_sequence bigint",
    "calendar": (
        "service_id string, monday bigint, tuesday bigint, wednesday bigint, thursday bigint, "
        "friday bigint, saturday bigint, sunday bigint, start_date string, end_date string"
    ),
}

PLAN_KEY = (
    "route_id",
    "route_short_name",
    "route_long_name",
    "route_type",
    "direction_id",
    "tipo_dia",
    "hh",
)
