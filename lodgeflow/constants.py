"""Domain constants of the tourism statistics feed.

These values define what the published tables mean, so they are stated once here and every job
takes them as overridable defaults.
"""

# Country and region codes that the destination code list carries but that are not cities.
BLOCKED_DESTINATION_CODES = [
    "AD", "AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "GE", "DE", "GR", "HU",
    "IS", "IE", "IT", "LV", "LT", "LU", "MT", "ME", "NL", "NO", "PL", "PT", "RO", "RU", "SM",
    "RS", "SK", "SI", "ES", "SE", "CH", "TR", "UA", "UK", "BU", "KA", "FO", "BEFLBRU", "NI",
    "SA", "ST", "TI", "OB", "VO", "WI", "NG", "JER",
]

# Market codes that are not real source markets.
BLOCKED_MARKET_CODES = ["NG"]

# Label of the all-markets total that the feed supplies (it is not computed here).
TOTAL_MARKET = "Total foreign and domestic"

# Period encodings sharing the ``month`` column.
ANNUAL_MONTH = 13  # annual figure supplied by the source, dated 31 December
FULL_YEAR_MONTH = 99  # computed sum of a complete year, dated 1 January
FULL_YEAR_SEASON = "Full year"

# A season counts only when all three of its months are present in the same series and year.
SEASONS = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Fall", (9, 10, 11)),
)

# City tiers: a destination, definition and year whose total-market figure reaches the threshold.
PREMIER_THRESHOLD = 2_000_000
PREMIER_CATEGORY = "Premier League City"
SECOND_CATEGORY = "Second Division City"

# Series key: the rows that share these columns form one monthly series.
SERIES_KEY = ("destination", "definition", "market", "year")
FACT_MERGE_KEY = ("destination", "definition", "market", "year", "month")
POPULATION_MERGE_KEY = ("destination", "definition", "year")

# Replies whose body carries one of these markers are authentication errors, not data.
TOKEN_ERROR_MARKERS = ("Token invalid", "Token missing")
REPLY_CHARSET = "ISO-8859-1"

# Fact requests ask for bed nights and arrivals together.
FACT_REQUEST_DEFINITION = "N:A"
FACT_YEARS_BACK = 2
POPULATION_YEARS_BACK = 1
BACKFILL_FIRST_YEAR = 2017

# Population bases and the two labels every population figure is stored under.
POPULATION_CITY = "POP"
POPULATION_SURROUNDINGS = "POPS"
POPULATION_LABELS = ("Bed nights - preferred definition", "Arrivals - preferred definition")

