"""Reporting views over the stored fact and population tables.

Stored tables may hold a row twice; every view first counts exact repeated rows once (a
partially aggregated ``distinct``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.constants import (
    ANNUAL_MONTH,
    FULL_YEAR_MONTH,
    POPULATION_LABELS,
    PREMIER_CATEGORY,
    PREMIER_THRESHOLD,
    SEASONS,
    SECOND_CATEGORY,
    TOTAL_MARKET,
)
from lodgeflow.functions import month_bit
from lodgeflow.session import dealt_by

SERIES = ["destination", "definition", "market", "year"]


def _monthly(facts: DataFrame, *kept: str) -> DataFrame:
    """Monthly figures with the columns ``kept``, exact repeated rows once, dealt out by destination and definition.

    What follows for a series, its markets or its years needs no further shuffle. The other columns only tell
    rows apart, so a hash stands for them.
    """
    columns = [*SERIES, "month", "value", *kept]
    others = [part for c in facts.columns if c not in columns for part in (F.col(c), F.col(c).isNull())]
    rows = facts.filter(F.col("month").between(1, 12)).select(*columns, F.xxhash64(*others).alias("_others"))
    return dealt_by(rows, "destination", "definition", rows=facts.count()).distinct().drop("_others")


def _known(*key: str) -> Column:
    """True where no part of a key is NULL, as NULL equals nothing."""
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in key))


def bed_nights_per_capita(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Full-year total-market figures per resident, by destination, definition and year."""
    yearly = facts.distinct().filter(
        F.col("month").isin(ANNUAL_MONTH, FULL_YEAR_MONTH) & (F.col("market") == TOTAL_MARKET)
    )
    label = (
        F.when(F.col("definition").startswith("N"), F.lit(POPULATION_LABELS[0]))
        .when(F.col("definition").startswith("A"), F.lit(POPULATION_LABELS[1]))
    )
    f = yearly.select("destination", "definition", "year", "month", "value", label.alias("_label"))
    p = population.distinct().select(
        "destination", "year", F.col("definition").alias("_label"), "population"
    )
    joined = f.join(p, ["destination", "year", "_label"])
    per_capita = F.when(F.col("population") != 0, F.col("value") / F.col("population"))
    return joined.select(
        "destination", "definition", "year", "month", "value", "population",
        per_capita.alias("per_capita"),
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Each monthly figure against the same month of the previous year."""
    key = SERIES + ["month"]
    sums = _monthly(facts).groupBy(*key).agg(F.sum("value").alias("value"))
    years = Window.partitionBy("destination", "definition", "market", "month").orderBy("year")
    follows = _known(*key) & (F.lag("year").over(years) == F.col("year") - 1)
    out = sums.withColumn("prev_value", F.when(follows, F.lag("value").over(years)))
    growth = F.when(
        F.col("value").isNotNull() & (F.col("prev_value") > 0),
        F.col("value") / F.col("prev_value") - 1,
    )
    return out.select(*key, "value", "prev_value", growth.alias("growth"))


def market_shares(facts: DataFrame, total_market: str = TOTAL_MARKET) -> DataFrame:
    """Each source market's share of the supplied all-market total per month."""
    key = ["destination", "definition", "year", "month"]
    sums = _monthly(facts).groupBy(*key, "market").agg(F.sum("value").alias("value"))
    total = F.max(F.when(F.col("market") == total_market, F.col("value"))).over(Window.partitionBy(*key))
    markets = sums.withColumn("total", F.when(_known(*key), total)).filter(F.col("market") != total_market)
    share = F.when(F.col("total") > 0, F.col("value") / F.col("total"))
    return markets.select(*key, "market", "value", "total", share.alias("share"))


def season_totals(facts: DataFrame) -> DataFrame:
    """Totals of each stored series by complete season, with the number of months."""
    names = [name for name, _ in SEASONS]
    rows = _monthly(facts.filter(F.col("season").isin(names)), "season")
    return rows.groupBy(*SERIES, "season").agg(
        F.sum("value").alias("value"), F.bit_count(F.bit_or(month_bit("month"))).cast("bigint").alias("months")
    )


def tier_counts(facts: DataFrame) -> DataFrame:
    """Distinct destinations per year, definition and city tier."""
    return facts.groupBy("year", "definition", "city_category").agg(
        F.count_distinct("destination").alias("destinations")
    )


def tier_changes(facts: DataFrame) -> DataFrame:
    """Destinations and definitions whose city tier differs from their previous stored year.

    A year's tier is premier when any stored row of that destination, definition and year
    says so. Years without stored rows are passed over.
    """
    key = ["destination", "definition", "year"]
    tiers = facts.groupBy(*key).agg(
        F.max(F.col("city_category") == PREMIER_CATEGORY).alias("_premier")
    ).select(
        *key,
        F.when(F.col("_premier"), F.lit(PREMIER_CATEGORY))
        .otherwise(F.lit(SECOND_CATEGORY))
        .alias("city_category"),
    )
    by_year = Window.partitionBy("destination", "definition").orderBy("year")
    previous = F.lag("city_category").over(by_year)
    return tiers.withColumn("previous_category", previous).filter(
        F.col("city_category") != F.col("previous_category")
    ).select(*key, "previous_category", "city_category")


def seasonal_shares(facts: DataFrame, total_market: str = TOTAL_MARKET) -> DataFrame:
    """Each complete season's share of the full-year total-market figure.

    Uses total-market series that have a computed full-year row (month 99); exact repeated
    rows count once.
    """
    key = ["destination", "definition", "year"]
    rows = facts.distinct().filter(F.col("market") == total_market)
    names = [name for name, _ in SEASONS]
    seasons = rows.filter(F.col("month").between(1, 12) & F.col("season").isin(names)).groupBy(
        *key, "season"
    ).agg(F.sum("value").alias("value"))
    full = rows.filter(F.col("month") == FULL_YEAR_MONTH).groupBy(*key).agg(
        F.sum("value").alias("full_year")
    )
    share = F.when(F.col("full_year") > 0, F.col("value") / F.col("full_year"))
    return seasons.join(full, key).select(*key, "season", "value", "full_year", share.alias("share"))


def population_growth(population: DataFrame) -> DataFrame:
    """Year-over-year change of the stored population per destination and label.

    Exact repeated rows count once; when a key still holds several figures the largest stands.
    """
    key = ["destination", "definition", "year"]
    figures = population.distinct().groupBy(*key).agg(F.max("population").alias("population"))
    prev = figures.select(
        "destination", "definition", (F.col("year") + 1).alias("year"),
        F.col("population").alias("prev_population"),
    )
    growth = F.when(
        F.col("population").isNotNull() & (F.col("prev_population") > 0),
        F.col("population") / F.col("prev_population") - 1,
    )
    return figures.join(prev, key, "left").select(
        *key, "population", "prev_population", growth.alias("growth")
    )


def population_as_of(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Full-year total-market figures with the last population known by then, and its year.

    Population figures come late, so recent years have none of their own. The computed full-year figure comes
    before the supplied one. Of several populations for a year the largest stands; unknown ones are passed over.
    Figures before the first known population have none. Windows hold one destination's years, not its rows.
    """
    label = (
        F.when(F.col("definition").startswith("N"), F.lit(POPULATION_LABELS[0]))
        .when(F.col("definition").startswith("A"), F.lit(POPULATION_LABELS[1]))
    )
    computed, supplied = (F.max(F.when(F.col("month") == m, F.col("value"))) for m in (FULL_YEAR_MONTH, ANNUAL_MONTH))
    totals = facts.filter(F.col("month").isin(ANNUAL_MONTH, FULL_YEAR_MONTH) & (F.col("market") == TOTAL_MARKET))
    totals = totals.groupBy("destination", "definition", "year").agg(F.coalesce(computed, supplied).alias("value"))
    totals = totals.withColumn("label", label)
    key = ["destination", "label", "year"]
    known = population.select("destination", F.col("definition").alias("label"), "year", "population")
    asked = totals.select(*key, F.lit(None).cast("long").alias("population"))
    years = known.unionAll(asked).groupBy(*key).agg(F.max("population").alias("population"))
    figure = F.when(F.col("population").isNotNull(), F.struct("population", F.col("year").alias("population_year")))
    so_far = Window.partitionBy("destination", "label").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    latest = years.select(*key, F.last(figure, ignorenulls=True).over(so_far).alias("latest"))
    per_capita = F.when(F.col("latest.population") != 0, F.col("value") / F.col("latest.population"))
    return totals.join(latest, key, "left").select(
        "destination", "definition", "year", "value", "latest.population", "latest.population_year",
        per_capita.alias("per_capita"),
    )


def full_year_bed_nights(facts: DataFrame) -> DataFrame:
    """The total market's bed nights per year, definition and destination.

    The computed full-year figure comes before the supplied one.
    """
    yearly = facts.filter(
        F.col("month").isin(ANNUAL_MONTH, FULL_YEAR_MONTH)
        & (F.col("market") == TOTAL_MARKET)
        & F.col("definition").startswith("N")
        & F.col("value").isNotNull()
    )
    best = lambda month: F.max(F.when(F.col("month") == month, F.col("value")))
    return yearly.groupBy("year", "definition", "destination").agg(
        F.coalesce(best(FULL_YEAR_MONTH), best(ANNUAL_MONTH)).alias("value")
    )


def destination_ranking(facts: DataFrame, top: int = 10) -> DataFrame:
    """League table of destinations by full-year bed nights per year and definition.

    The computed full-year figure comes before the supplied one. Ties share a rank, and all rows
    of rank ``top`` or better are given, with the rank of the year before among all destinations.
    """
    figures = full_year_bed_nights(facts)
    by_value = Window.partitionBy("year", "definition").orderBy(F.desc("value"))
    ranked = figures.withColumn("rank", F.rank().over(by_value).cast("bigint"))
    previous = ranked.select(
        (F.col("year") + 1).alias("year"), "definition", "destination", F.col("rank").alias("previous_rank")
    )
    return (
        ranked.filter(F.col("rank") <= top)
        .join(previous, ["year", "definition", "destination"], "left")
        .select(
            "year",
            "definition",
            "rank",
            "destination",
            "value",
            "previous_rank",
            (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
        )
    )


def full_year_estimates(facts: DataFrame) -> DataFrame:
    """Full-year figures expected of series whose last months are still to come.

    A series with the months 1 to m is scaled up by the year before, which must be complete. The
    tier follows from the estimate of the total market.
    """
    figures = [F.sum(F.when(F.col("month") == m, F.col("value"))) for m in range(1, 13)]
    series = _monthly(facts).groupBy(*SERIES).agg(F.array(*figures).alias("_figures"))
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + F.coalesce(b, F.lit(0)))
    series = series.withColumn("months", F.size(F.array_compact("_figures")).cast("bigint"))
    first = lambda values: F.slice(values, F.lit(1), F.col("months").cast("int"))
    years = Window.partitionBy("destination", "definition", "market").orderBy("year")
    before = F.lag(F.struct("year", "months", "_figures")).over(years)
    running = series.withColumn("_before", before).filter(
        _known(*SERIES)
        & F.col("months").between(1, 11)
        & (F.size(F.array_compact(first("_figures"))) == F.col("months"))
        & (F.col("_before.year") == F.col("year") - 1)
        & (F.col("_before.months") == 12)
    )
    to_date, whole, part = total("_figures"), total("_before._figures"), total(first("_before._figures"))
    estimate = F.try_divide(to_date.cast("double") * whole, part)
    estimates = running.select(*SERIES, "months", to_date.alias("to_date"), estimate.alias("estimate"))
    tier = F.when(F.col("estimate") >= PREMIER_THRESHOLD, PREMIER_CATEGORY).when(
        F.col("estimate") < PREMIER_THRESHOLD, SECOND_CATEGORY
    )
    markets = Window.partitionBy("destination", "definition", "year")
    expected = F.max(F.when(F.col("market") == TOTAL_MARKET, tier)).over(markets)
    return estimates.withColumn("expected_category", expected)


def country_rollup(facts: DataFrame) -> DataFrame:
    """Full-year bed nights and arrivals by market for every destination, every country and in all.

    A destination counts once, with its highest computed figure, or its highest supplied one if it has
    no other. Markets are never added up, as the all-market total is one of them.
    """
    countries = facts.groupBy("destination").agg(F.max("country").alias("country"))
    measure = F.substring("definition", 1, 1)
    yearly = facts.withColumn("measure", measure).filter(
        F.col("month").isin(ANNUAL_MONTH, FULL_YEAR_MONTH) & F.col("value").isNotNull() & F.col("measure").isin("N", "A")
    )
    best = [F.max(F.when(F.col("month") == month, F.col("value"))) for month in (FULL_YEAR_MONTH, ANNUAL_MONTH)]
    figures = yearly.groupBy("measure", "year", "market", "destination").agg(F.coalesce(*best).alias("value"))
    shared = [F.col(c) for c in ("measure", "year", "market")]
    country, destination = F.col("country"), F.col("destination")
    levels = [[*shared, country, destination], [*shared, country], shared]
    rolled = figures.join(countries, "destination").groupingSets(levels, *levels[0])
    summed = rolled.agg(
        F.sum("value").alias("value"),
        F.count("*").alias("destinations"),
        F.when(F.grouping("destination") == 0, "destination")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
        .alias("level"),
    )
    return summed.select("level", "measure", "year", "market", "country", "destination", "value", "destinations")


def average_stay(facts: DataFrame) -> DataFrame:
    """Bed nights per arrival by destination, scope, market and year, and the change from the year before.

    A definition's scope is all but its first letter, so bed nights and arrivals of the same places belong
    together. Only months with both figures count. The change compares months counted in both years.
    """
    key = ["destination", "scope", "market", "year"]
    highest = lambda letter: F.max(F.when(F.col("definition").startswith(letter), F.col("value")))
    monthly = (
        facts.filter(F.col("month").between(1, 12) & F.substring("definition", 1, 1).isin("N", "A"))
        .withColumn("scope", F.expr("substring(definition, 2)"))
        .groupBy(*key, "month")
        .agg(highest("N").alias("nights"), highest("A").alias("arrivals"))
        .filter(F.col("nights").isNotNull() & (F.col("arrivals") > 0))
    )
    earlier = monthly.withColumn("year", F.col("year") + 1).withColumnsRenamed(
        {"nights": "earlier_nights", "arrivals": "earlier_arrivals"}
    )
    both = monthly.join(earlier, [*key, "month"], "left")
    compared = F.col("earlier_arrivals").isNotNull()
    stay = lambda nights, arrivals: F.sum(F.when(compared, F.col(nights))) / F.sum(F.when(compared, F.col(arrivals)))
    return both.groupBy(*key).agg(
        F.count("*").alias("months"),
        F.sum("nights").alias("bed_nights"),
        F.sum("arrivals").alias("arrivals"),
        (F.sum("nights") / F.sum("arrivals")).alias("average_stay"),
        (stay("nights", "arrivals") - stay("earlier_nights", "earlier_arrivals")).alias("change"),
    )
