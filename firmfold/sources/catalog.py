"""Specifications of the three sources and their mappings to the common schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from firmfold.operators.frames import union_all

GG, FB, WB = "GG", "FB", "WB"

COMMON_COLUMNS = (
    "domain",
    "name",
    "country_code",
    "country_name",
    "region_code",
    "region_name",
    "city",
    "zip_code",
    "address",
    "phone",
    "category",
)

# Natural keys for a location, a company at a location, and one source's record of that company.
LOCATION_KEY = ("domain", "country_name", "city")
COMPANY_KEY = (*LOCATION_KEY, "name")
RECORD_KEY = ("src", *COMPANY_KEY)

# Harmonised DataFrames keyed by source tag, highest priority first.
Sources = Mapping[str, DataFrame]


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema, preserving '+' in phones and leading zeros in zip codes."""
    return StructType([StructField(column, StringType()) for column in columns])


@dataclass(frozen=True, eq=False)
class SourceSpec:
    """A source's file format, storage names and mapping to the common schema.

    `tag` identifies the source's rows in results, `name` is its export directory, `table` its
    Parquet table in the data directory, `view` its SQL view name, and `stem` its CSV filename stem.
    """

    tag: str
    name: str
    table: str
    view: str
    stem: str
    delimiter: str
    columns: tuple[str, ...]
    common_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def undeclared(
        cls, name: str, delimiter: str, columns: Iterable[str]
    ) -> "SourceSpec":
        """Create a spec for an extract outside the catalog, using `name` for every identifier."""
        return cls(name, name, name, name, name, delimiter, tuple(columns))

    @property
    def schema(self) -> StructType:
        """The all-string schema of the declared columns."""
        return build_string_schema(self.columns)

    def harmonise(self, rows: DataFrame) -> DataFrame:
        """Map `rows` to the common schema and add the `src` tag, preserving any extra columns."""
        present_cols = {
            self.common_names.get(column, column) for column in self.columns
        }
        missing_cols = {
            c: lit(None).cast("string") for c in COMMON_COLUMNS if c not in present_cols
        }
        renamed_df = rows.withColumnsRenamed(dict(self.common_names))
        return renamed_df.withColumns({"src": lit(self.tag), **missing_cols})


MAP = SourceSpec(
    tag=GG,
    name="map",
    table="map_listings",
    view="map_dataset",
    stem="map_dataset",
    delimiter=",",
    # The columns of a map directory extract, in file order.
    columns=(
        "address",
        "category",
        "city",
        "country_code",
        "country_name",
        "name",
        "phone",
        "phone_country_code",
        "raw_address",
        "raw_phone",
        "region_code",
        "region_name",
        "text",
        "zip_code",
        "domain",
    ),
)

SOCIAL = SourceSpec(
    tag=FB,
    name="social",
    table="social_pages",
    view="social_dataset",
    stem="social_dataset",
    delimiter=",",
    # The columns of a social network extract, in file order.
    columns=(
        "domain",
        "address",
        "categories",
        "city",
        "country_code",
        "country_name",
        "description",
        "email",
        "link",
        "name",
        "page_type",
        "phone",
        "phone_country_code",
        "region_code",
        "region_name",
        "zip_code",
    ),
    common_names={"categories": "category"},
)

SITE = SourceSpec(
    tag=WB,
    name="site",
    table="site_profiles",
    view="site_dataset",
    stem="site_dataset",
    delimiter=";",
    # The columns of a website crawl extract, in file order.
    columns=(
        "root_domain",
        "domain_suffix",
        "language",
        "legal_name",
        "main_city",
        "main_country",
        "main_region",
        "phone",
        "site_name",
        "tld",
        "s_category",
    ),
    common_names={
        "root_domain": "domain",
        "legal_name": "name",
        "main_city": "city",
        "main_country": "country_name",
        "main_region": "region_name",
        "s_category": "category",
    },
)

SOURCE_SPECS = (MAP, SOCIAL, SITE)
SOURCE_TAGS = tuple(spec.tag for spec in SOURCE_SPECS)


def union_sources(
    sources: Sources, columns: Iterable[str] = COMMON_COLUMNS
) -> DataFrame:
    """Union all sources, selecting `src` and the given common columns."""
    return union_all(df.select("src", *columns) for df in sources.values())


def source_priority(tags: Iterable[str]) -> Column:
    """Return the 1-based position of a row's `src` in `tags`."""
    return array_position(lit(list(tags)), col("src"))


def union_named_records(sources: Sources) -> DataFrame:
    """Union all sources, keeping only rows with a non-null name."""
    return union_sources(sources).filter(col("name").isNotNull())


def split_by_source(records_df: DataFrame) -> Sources:
    """Split records by `src`, reversing `union_sources`. Rows from unknown sources are dropped."""
    return {tag: records_df.filter(col("src") == tag) for tag in SOURCE_TAGS}
