"""Transform raw countries API responses into a country table enriched with GDP data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, posexplode, when

from martwork.functions.documents import parse_json_records
from martwork.functions.nested import first_item, first_key, or_default
from martwork.functions.numbers import bucketize, rounded_density, rounded_ratio
from martwork.model import UNKNOWN
from martwork.model.landing import COUNTRIES_API, filter_by_source
from martwork.operators.dedup import first_per_key
from martwork.operators.ordering import asc, desc
from martwork.operators.ranking import top_n
from martwork.operators.shaping import flag_and_fill_nulls
from martwork.session import run_concurrently
from martwork.sources.files import scratch_folder
from martwork.sources.lake import Lake
from martwork.sources.tables import read_table

COUNTRY_FIELDS = """
    name struct<common string>, capital array<string>, population bigint, area double,
    region string, subregion string, currencies map<string, string>, timezones array<string>"""

# Minimum population for each size category; countries below both thresholds are "Small".
POPULATION_THRESHOLDS = {"Large": 100_000_000, "Medium": 10_000_000}

_HTTP_OK = 200


def flatten_countries(responses: DataFrame) -> DataFrame:
    """Flatten successful, well-formed responses into typed country rows, filling in defaults."""
    country = col("country")
    exploded_df = responses.filter(col("status_code") == _HTTP_OK).select(
        "*",
        posexplode(parse_json_records("payload", COUNTRY_FIELDS)).alias(
            "index", "country"
        ),
    )
    return exploded_df.select(
        "file_id",
        (col("index") + 1).alias("position"),
        or_default(country["name"]["common"], UNKNOWN).alias("country_name"),
        first_item(country["capital"], UNKNOWN).alias("capital"),
        or_default(country["population"], 0).alias("population"),
        or_default(country["area"], 0).alias("area_km2"),
        or_default(country["region"], UNKNOWN).alias("region"),
        or_default(country["subregion"], UNKNOWN).alias("subregion"),
        first_key(country["currencies"], UNKNOWN).alias("currency"),
        first_item(country["timezones"], UNKNOWN).alias("timezone"),
        "fetched_at",
        "source_system",
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that ``flatten_countries`` skips, with a rejection ``reason``."""
    call_failed = ~col("status_code").eqNullSafe(_HTTP_OK)
    rejected_df = responses.filter(
        call_failed | parse_json_records("payload", COUNTRY_FIELDS).isNull()
    )
    return rejected_df.withColumn(
        "reason", when(call_failed, "failed_call").otherwise("malformed")
    )


def deduplicate_countries(responses: DataFrame) -> DataFrame:
    """Keep the earliest record for each country, so re-ingesting a response is idempotent."""
    order_by = ["fetched_at", "file_id", "position"]
    return first_per_key(flatten_countries(responses), ["country_name"], order_by)


def enrich_countries(countries: DataFrame, country_gdp: DataFrame) -> DataFrame:
    """Add GDP, population density and a size category. Missing GDP is flagged and set to 0."""
    joined_df = countries.join(country_gdp, "country_name", "left")
    return flag_and_fill_nulls(
        joined_df, "gdp_usd_billion", "gdp_available", 0
    ).withColumns(
        {
            "gdp_growth_pct": or_default("gdp_growth_pct", 0),
            "pop_density": rounded_density("population", "area_km2"),
            "pop_category": bucketize(
                "population", POPULATION_THRESHOLDS, below="Small"
            ),
        }
    )


def summarise_subregions(countries: DataFrame) -> DataFrame:
    """Aggregate country count, population and mean GDP by subregion. Missing GDP counts as 0."""
    mean_gdp = rounded_ratio(F.sum("gdp_usd_billion"), count("*"), half_even=True)
    return countries.groupBy("subregion").agg(
        count("*").alias("country_count"),
        F.sum("population").alias("total_population"),
        mean_gdp.alias("avg_gdp"),
    )


def load_country_layers(
    landed_files: DataFrame, country_gdp: DataFrame, root: str
) -> DataFrame:
    """Load API responses into bronze, silver and gold, and return the silver countries table."""
    lake = Lake(landed_files.sparkSession, root)
    responses = lake.write(
        filter_by_source(landed_files, COUNTRIES_API), "bronze", "country_responses"
    )
    enriched_df = enrich_countries(deduplicate_countries(responses), country_gdp)
    countries, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(enriched_df, "silver", "countries"),
        lambda: lake.write(
            get_rejected_responses(responses), "quarantine", "country_responses"
        ),
    )
    population_df = countries.select(
        "country_name", "population", "pop_density", "pop_category"
    )
    most_populous_df = top_n(
        population_df, [desc("population"), asc("country_name")], 5
    )
    run_concurrently(
        lake.spark,
        lambda: lake.write(summarise_subregions(countries), "gold", "subregions"),
        lambda: lake.write(most_populous_df, "gold", "most_populous_countries"),
    )
    return countries


def country_layers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the silver countries table: flattened, deduplicated by name and enriched."""
    countries = load_country_layers(
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "country_gdp"),
        scratch_folder(spark, "countries"),
    )
    return countries.drop("file_id", "position", "region", "timezone", "source_system")


def country_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the country records from all valid responses, including duplicates."""
    return flatten_countries(
        filter_by_source(read_table(spark, data_dir, "landed_files"), COUNTRIES_API)
    )


def country_subregion_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold summary of deduplicated countries by subregion."""
    responses = filter_by_source(
        read_table(spark, data_dir, "landed_files"), COUNTRIES_API
    )
    country_gdp = read_table(spark, data_dir, "country_gdp")
    summary = summarise_subregions(
        enrich_countries(deduplicate_countries(responses), country_gdp)
    )
    return Lake(spark, scratch_folder(spark, "subregions")).write(
        summary, "gold", "subregions"
    )


def country_gdp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each country appears in the API responses, the GDP table or both."""
    responses = filter_by_source(
        read_table(spark, data_dir, "landed_files"), COUNTRIES_API
    )
    api_df = deduplicate_countries(responses).withColumn("in_api", lit(True))
    gdp_df = read_table(spark, data_dir, "country_gdp").withColumn("in_gdp", lit(True))
    source = when(isnull("in_gdp"), "api_only").when(isnull("in_api"), "gdp_only")
    return api_df.join(gdp_df, "country_name", "full").select(
        "country_name",
        source.otherwise("both").alias("found_in"),
        "population",
        "gdp_usd_billion",
        "gdp_growth_pct",
    )
