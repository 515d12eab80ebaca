"""Parse free-text addresses into standard components, so that sources can be merged on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    size,
    struct,
    substring_index,
    when,
)

from firmfold.functions.postal import plain_words, with_address_parts
from firmfold.functions.text import filled, has_token, or_empty, normalize_whitespace
from firmfold.operators.frames import alias_columns, repartition_small_scan
from firmfold.operators.joins import broadcast_if_small, lookup
from firmfold.sources.catalog import MAP, SOCIAL, Sources, union_sources
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint

_SOURCE_COLUMNS = ("src", "domain", "name", "address")
_ADDRESS_COMPONENTS = ("house_number", "street", "unit", "po_box", "postcode")


def parse_addresses(sources: Sources, gazetteer: DataFrame) -> DataFrame:
    """Return each source row that has an address, with the address parsed into components.

    A postcode or town missing from the text falls back to the row's own columns. A town that
    matches a gazetteer name or alias gets the gazetteer's spelling and `place_id`. Towns are not
    fuzzy-matched, since a similar name may be a village missing from the gazetteer. A town is also
    left unchanged if the row's region cannot disambiguate places with the same name.

    Rows with equal `address_key` have the same address. The key consists of the country, postcode
    (or region as a fallback), town, street or PO box, house number and unit. It is null if the
    town is missing, or if both street and PO box are missing.
    """
    records = repartition_small_scan(
        union_sources(sources).filter(has_token("address"))
    )
    fallback_postcode = when(
        col("zip_code").rlike(r"\d"), lower(normalize_whitespace("zip_code"))
    )
    location_columns = {
        "postcode": coalesce("postcode", fallback_postcode),
        "town": coalesce("town", filled(lower(normalize_whitespace("city")))),
        "country": coalesce(plain_words("country_name"), plain_words("country_code")),
        "regions": _region_names(),
    }
    parsed = with_address_parts(records, "address", "city").withColumns(
        location_columns
    )
    selected_columns = [
        *_SOURCE_COLUMNS,
        *_ADDRESS_COMPONENTS,
        "town",
        "remarks",
        "country",
        "regions",
    ]
    parsed = checkpoint(
        parsed.select(*selected_columns, plain_words("town").alias("spelled"))
    )

    def is_region_compatible(place: Column) -> Column:
        is_region_unknown = (size("regions") == 0) | (size(place["regions"]) == 0)
        return is_region_unknown | arrays_overlap("regions", place["regions"])

    candidates = F.filter("places", is_region_compatible)
    resolved = (
        lookup(parsed, _index_places_by_name(gazetteer), ["country", "spelled"])
        .withColumn("place", when(size(candidates) == 1, get(candidates, 0)))
        .withColumn("town", coalesce("place.city", "town"))
    )
    area = coalesce(substring_index("postcode", "-", 1), get("regions", 0))
    town = plain_words("town")
    street_or_po_box = coalesce("street", concat(lit("po box "), "po_box"))
    key_parts = map(
        or_empty, ("country", area, town, street_or_po_box, "house_number", "unit")
    )
    address_key = when(
        town.isNotNull() & street_or_po_box.isNotNull(), concat_ws("|", *key_parts)
    ).alias("address_key")
    return resolved.select(
        *_SOURCE_COLUMNS,
        *_ADDRESS_COMPONENTS,
        "town",
        "place.place_id",
        "remarks",
        address_key
    )


def _region_names() -> Column:
    return array_compact(array(plain_words("region_code"), plain_words("region_name")))


def _index_places_by_name(gazetteer: DataFrame) -> DataFrame:
    """Group the gazetteer's `places` by `country` and normalized name or alias (`spelled`)."""
    names = gazetteer.withColumn(
        "name", explode(concat(array("city"), coalesce("aliases", array())))
    )
    keys = {"country": plain_words("country_name"), "spelled": plain_words("name")}
    place = struct("place_id", "city", _region_names().alias("regions"))
    return broadcast_if_small(
        names.groupBy(*alias_columns(keys)).agg(collect_set(place).alias("places"))
    )


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the map and social addresses into house number, street, unit, postcode and town."""
    sources = read_sources(spark, data_dir, (MAP, SOCIAL))
    return parse_addresses(sources, read_table(spark, data_dir, "gazetteer"))
