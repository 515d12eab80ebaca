"""Tests for address parsing, using examples and the sources' structured address columns."""

from firmfold.plans.cleansing.postal import standardize_addresses
from firmfold.sources.tables import read_table
from tests.support import write_tables

# Synthetic addresses mapped to their house number, street, unit, box, postcode, town and remarks.
EXAMPLES = {
    "84 Elm Avenue Unit 39, Ely, VIA 085816, Norland": "84|elm avenue|39||085816|ely|",
    "#39, 84 elm ave, 085816, ely, via, norland": "84|elm avenue|39||085816|ely|",
    "12b  St. Émile's Rd. · St. Anna": "12b|st emile s road||||st. anna|",
    "Lindenweg 5, 10115 Neustadt": "5|lindenweg|||10115|neustadt|",
    "10250 5th Ave, Suite B, Port Ely": "10250|5th avenue|b|||port ely|",
    "Mill Lane, Ely, CB7 4AA": "|mill lane|||cb7 4aa|ely|",
    "3 Stela Way, Ely; past 4 Oak Road Unit 8": "3|stela way||||ely|past 4 Oak Road Unit 8",
    "12 N Main St, Ely": "12|north main street||||ely|",
    "1600 Elm Ave. NW, Ely, CO 20500-1234": "1600|elm avenue northwest|||20500-1234|ely|",
    "9 E St, Ely": "9|e street||||ely|",
    "Via Molino, 15, 00184 Ely": "15|via molino|||00184|ely|",
    "The Old Mill, 4 Mill Lane, Ely": "4|mill lane||||ely|",
    "5 Oak Road Ely CB7 4AA": "5|oak road|||cb7 4aa|ely|",
    "5 Mill Rd, 2nd floor, Ely": "5|mill road|2|||ely|",
    "Ground Floor, 5 Mill Rd, Ely": "5|mill road|0|||ely|",
    "5 Mill Rd, Springfield IL 62701": "5|mill road|||62701|springfield|",
    "P.O. Box 2558": "|||2558|||",
    "ely, norland": "|||||ely|",
    "???": "||||||",
}


def test_address_variants_share_address_key(spark, tmp_path):
    norland = {"country_name": "norland"}
    data_dir = write_tables(
        tmp_path,
        map_listings=[
            norland | {"address": "7 Oak Street Unit 2, Sáint Anna, CO 0012, Norland"}
        ],
        social_pages=[
            norland | {"address": "#2, 7 oak st, 0012, st. anna, co, norland"},
            norland
            | {
                "address": "7 Oak Street Unit 2",
                "city": "Saint Anna ",
                "zip_code": "0012",
            },
            norland | {"address": " "},
        ],
        gazetteer=[(5, "xa", "norland", None, None, "sáint anna", ["st. anna"])],
    )
    rows = standardize_addresses(spark, data_dir).drop("src", "address").collect()
    assert len(rows) == 3
    ((*_, postcode, town, place_id, _, address_key),) = set(rows)
    assert (postcode, town, place_id) == ("0012", "sáint anna", 5)
    assert address_key == "norland|0012|saint anna|oak street|7|2"


def test_disambiguates_towns_with_same_name(spark, tmp_path):
    expected = {
        ("12 High St, London", "UK", None, None): ("uk||london|high street|12|", None),
        ("12 High St, London", "Canada", None, None): (
            "canada||london|high street|12|",
            None,
        ),
        ("1 Oak Rd, Springfield", "US", "IL", None): (
            "us|il|springfield|oak road|1|",
            1,
        ),
        ("1 Oak Rd, Springfield MA", "US", "MA", "Springfield"): (
            "us|ma|springfield|oak road|1|",
            2,
        ),
        ("1 Oak Rd, Springfield OR 97477", "US", None, None): (
            "us|97477|springfield|oak road|1|",
            None,
        ),
        ("1 Oak Rd, East Wing, Ely", "UK", None, "ely"): ("uk||ely|oak road|1|", None),
        ("1 Oak Rd, Little Ely", "UK", None, "ely"): (
            "uk||little ely|oak road|1|",
            None,
        ),
    }
    columns = "address", "country_name", "region_code", "city", "name"
    data_dir = write_tables(
        tmp_path,
        map_listings=[
            dict(zip(columns, (*row, str(i)), strict=True))
            for i, row in enumerate(expected)
        ],
        gazetteer=[
            (i, "us", "us", region, None, "springfield", None)
            for i, region in ((1, "il"), (2, "ma"))
        ],
    )
    rows = standardize_addresses(spark, data_dir).orderBy("name").collect()
    assert [(row.address_key, row.place_id) for row in rows] == list(expected.values())
