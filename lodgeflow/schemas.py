"""Declared schemas of the landed and stored tables.

Every reader applies these schemas instead of inferring them, so a drifting file fails loudly
and the Parquet scan reads only the declared columns.
"""

from pyspark.sql import types as T

S, L, D, DT, B = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.BinaryType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_COUNTS = _struct(
    ("destination", S), ("definition", S), ("market", S), ("year", S), ("month", S),
    ("value", S), ("extract_id", L), ("landed_at", TS),
)
FACT_REPLIES = _struct(
    ("reply_id", L), ("destination", S), ("definition", S), ("year", L), ("fetched_at", TS),
    ("body", B),
)
POPULATION_REPLIES = _struct(
    ("reply_id", L), ("destination", S), ("basis", S), ("year", L), ("fetched_at", TS),
    ("body", B),
)
CODE_REPLIES = _struct(("reply_id", L), ("list_kind", S), ("fetched_at", TS), ("body", B))
CODE_LIST = _struct(("code", S), ("label", S), ("pos", L))
GEO = _struct(("destination", S), ("country", S), ("latitude", D), ("longitude", D))
GAZETTEER = _struct(
    ("query", S), ("display_name", S), ("latitude", D), ("longitude", D), ("hit_rank", L),
)
GEO_ALIASES = _struct(("destination", S), ("query", S))
FACTS = _struct(
    ("destination", S), ("definition", S), ("market", S), ("year", L), ("month", L),
    ("value", L), ("date", DT), ("city_category", S), ("season", S), ("country", S),
    ("latitude", D), ("longitude", D),
)
POPULATION = _struct(
    ("destination", S), ("year", L), ("date", DT), ("definition", S), ("population", L),
)

# Built facts before locations are attached, in output order.
BUILT_FACTS = _struct(
    ("destination", S), ("definition", S), ("market", S), ("year", L), ("month", L),
    ("value", L), ("date", DT), ("season", S), ("city_category", S),
)

TABLES = {
    "raw_counts": RAW_COUNTS,
    "fact_replies": FACT_REPLIES,
    "population_replies": POPULATION_REPLIES,
    "code_replies": CODE_REPLIES,
    "destination_codes": CODE_LIST,
    "market_codes": CODE_LIST,
    "geo_cache": GEO,
    "gazetteer": GAZETTEER,
    "geo_aliases": GEO_ALIASES,
    "facts_history": FACTS,
    "population_history": POPULATION,
}
