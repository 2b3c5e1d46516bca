"""Lookups used by the loader for feed country codes and event names.

Both are stored in the manually maintained ``feed_lookups`` table and distinguished by its ``kind``
column, so adding an event or nationality needs no code change. A new warehouse is seeded with
the world championship mappings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import is_present
from lapledger.sources.schemas import SCHEMAS, ddl

# The world championship's events in calendar order: circuit, city and ISO country code.
CHAMPIONSHIP_EVENTS = {
    "Bahrain Grand Prix": ("Bahrain International Circuit", "Sakhir", "BH"),
    "Saudi Arabian Grand Prix": ("Jeddah Corniche Circuit", "Jeddah", "SA"),
    "Australian Grand Prix": ("Albert Park Circuit", "Melbourne", "AU"),
    "Japanese Grand Prix": ("Suzuka International Racing Course", "Suzuka", "JP"),
    "Chinese Grand Prix": ("Shanghai International Circuit", "Shanghai", "CN"),
    "Miami Grand Prix": ("Miami International Autodrome", "Miami", "US"),
    "Emilia Romagna Grand Prix": ("Autodromo Enzo e Dino Ferrari", "Imola", "IT"),
    "Monaco Grand Prix": ("Circuit de Monaco", "Monte Carlo", "MC"),
    "Canadian Grand Prix": ("Circuit Gilles Villeneuve", "Montreal", "CA"),
    "Spanish Grand Prix": ("Circuit de Barcelona-Catalunya", "Barcelona", "ES"),
    "Austrian Grand Prix": ("Red Bull Ring", "Spielberg", "AT"),
    "British Grand Prix": ("Silverstone Circuit", "Silverstone", "GB"),
    "Hungarian Grand Prix": ("Hungaroring", "Mogyorod", "HU"),
    "Belgian Grand Prix": ("Circuit de Spa-Francorchamps", "Spa", "BE"),
    "Dutch Grand Prix": ("Circuit Zandvoort", "Zandvoort", "NL"),
    "Italian Grand Prix": ("Autodromo Nazionale Monza", "Monza", "IT"),
    "Azerbaijan Grand Prix": ("Baku City Circuit", "Baku", "AZ"),
    "Singapore Grand Prix": ("Marina Bay Street Circuit", "Singapore", "SG"),
    "United States Grand Prix": ("Circuit of the Americas", "Austin", "US"),
    "Mexico City Grand Prix": ("Autodromo Hermanos Rodriguez", "Mexico City", "MX"),
    "São Paulo Grand Prix": ("Autodromo Jose Carlos Pace", "São Paulo", "BR"),
    "Las Vegas Grand Prix": ("Las Vegas Strip Circuit", "Las Vegas", "US"),
    "Qatar Grand Prix": ("Lusail International Circuit", "Lusail", "QA"),
    "Abu Dhabi Grand Prix": ("Yas Marina Circuit", "Abu Dhabi", "AE"),
}

# The timing feed's three-letter nationality codes: country name and ISO country code.
NATIONALITIES = {
    "NED": ("Netherlands", "NL"),
    "GBR": ("United Kingdom", "GB"),
    "MEX": ("Mexico", "MX"),
    "MON": ("Monaco", "MC"),
    "ESP": ("Spain", "ES"),
    "FRA": ("France", "FR"),
    "GER": ("Germany", "DE"),
    "ITA": ("Italy", "IT"),
    "FIN": ("Finland", "FI"),
    "AUS": ("Australia", "AU"),
    "JPN": ("Japan", "JP"),
    "DEN": ("Denmark", "DK"),
    "CAN": ("Canada", "CA"),
    "USA": ("United States", "US"),
    "CHN": ("China", "CN"),
    "THA": ("Thailand", "TH"),
    "BRA": ("Brazil", "BR"),
    "ARG": ("Argentina", "AR"),
    "NZL": ("New Zealand", "NZ"),
    "BEL": ("Belgium", "BE"),
    "POL": ("Poland", "PL"),
    "AUT": ("Austria", "AT"),
}


def default_lookups(spark: SparkSession) -> DataFrame:
    """Return the world championship's events and nationalities as a ``feed_lookups`` table."""
    events = [("event", name, *venue) for name, venue in CHAMPIONSHIP_EVENTS.items()]
    countries = [
        ("country", code, name, None, iso)
        for code, (name, iso) in NATIONALITIES.items()
    ]
    return spark.createDataFrame(events + countries, ddl(SCHEMAS["feed_lookups"]))


def country_lookup(lookups: DataFrame) -> DataFrame:
    """Return the ``iso_code`` for each usable feed ``country_code``."""
    return lookups.where(
        (F.col("kind") == "country") & is_present("feed_value")
    ).select(F.col("feed_value").alias("country_code"), "iso_code")


def event_lookup(lookups: DataFrame) -> DataFrame:
    """Return the ``circuit_name``, ``city`` and ``iso_code`` for each known ``event_name``."""
    return lookups.where(F.col("kind") == "event").select(
        F.col("feed_value").alias("event_name"),
        F.col("mapped_name").alias("circuit_name"),
        "city",
        "iso_code",
    )
