"""Parse lot, block, plat, section and boundary courses from free-text legal descriptions of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.columns import alias_columns
from parcelstar.functions.text import null_if_placeholder

# Match a label, list or range. Later labels are stricter because letters after a separator may start the plat name.
_FIRST_LABEL = (
    r"(?!(?:OF|IN|NO|AND|THE|LOT|LT|BLK|TR|PB|SEC)\b)(?:\d+[A-Z]{0,2}|[A-Z]{1,3}\d*)\b"
)
_NEXT_LABEL = r"(?:\d+[A-Z]?|[A-Z]\d*|[A-Z]{2}(?=\s*(?:$|[,&;]|(?:AND|BLK|BLOCK)\b)))\b(?! ?(?:[\d/'.]\d|'|FT\b))"
_AND = r"\s*(?:,?\s*(?:&|\bAND\b)|,)\s*"
_THROUGH = r"\s*(?:-|\b(?:THRU|THROUGH|TO)\b)\s*"
_LABEL = rf"({_FIRST_LABEL}(?:(?:{_AND}|{_THROUGH}){_NEXT_LABEL})*+)"
_LABELLED_ATTRIBUTES = ("lot", "block", "tract", "parcel")

# Regex for each attribute in upper-case deed text. The first capture group holds the value.
ATTRIBUTE_PATTERNS = {
    "lot": rf"(?:\b(?:LOTS?|LT)\b\.?\s*|\bL(?=\d)|^\s*#\s*){_LABEL}",
    "block": rf"\b(?:BLOCK|BLK)\b\.?\s*{_LABEL}",
    "tract": rf'\b(?:TRACT|TR)\b\.?\s*"?{_LABEL}"?',
    "portion": r"\b([NSEW] ?\d+(?:\.\d+)? ?(?:'|FT)) OF\b",
    "plat_book": r"\b(?:PB|PLAT BOOK)\s*(\d+)(?:\s*(?:/|PG|PAGE)\s*\d+)?",
    "plat_page": r"\b(?:PB|PLAT BOOK)\s*\d+\s*(?:/|PG|PAGE)\s*(\d+)",
    # 'SEC 2' after a plat name is a plat phase. Match a land section only at the start of the text or before its quarter.
    "section": r"(?:^\s*SEC(?:TION)?|\bSEC(?:TION)?(?=\s*\d+\s+[NS][EW] ?(?:¼|1/4)))\s*(\d+)",
    "section_quarter": r"\b([NS][EW]) ?(?:¼|1/4)",
    "parcel": rf"\b(?:PARCEL|PCL)\b\.?\s*{_LABEL}",
}

# A boundary course such as N 12°30'5" E 104.5 FT. Capture groups: N/S, degrees, minutes, seconds, E/W, feet.
_COURSE = (
    r"\b([NS])(?:ORTH|OUTH)?\s*(\d{1,2})\s*(?:°|DEG[A-Z]*)\s*(?:(\d{1,2})\s*(?:'|MIN[A-Z]*)\s*)?"
    r"(?:(\d{1,2}(?:\.\d+)?)\s*(?:\"|SEC[A-Z]*)\s*)?([EW])(?:AST|EST)?[\s,]*(\d[\d,]*(?:\.\d+)?)\s*(?:FT|FEET|')"
)


def parse_boundary_courses(text: Column) -> Column:
    """Parse upper-case deed text into an ordered array of ``(azimuth_degrees, feet)``, with north at 0 and east at 90."""

    def parse_course(groups: Column) -> Column:
        def parse_number(index: int) -> Column:
            return F.coalesce(
                F.replace(groups[index], F.lit(",")).try_cast("double"), F.lit(0.0)
            )

        angle = parse_number(1) + parse_number(2) / 60 + parse_number(3) / 3600
        from_north = F.when(groups[0] == "N", angle).otherwise(180 - angle)
        azimuth = F.when(groups[4] == "E", from_north).otherwise(
            (360 - from_north) % 360
        )
        return F.struct(*alias_columns(azimuth_degrees=azimuth, feet=parse_number(5)))

    matches = F.regexp_extract_all(text, F.lit(_COURSE), 0)
    match_groups = F.transform(
        matches,
        lambda match: F.split(
            F.regexp_replace(match, _COURSE, "$1;$2;$3;$4;$5;$6"), ";"
        ),
    )
    return F.transform(match_groups, parse_course)


def with_deed_attributes(members: DataFrame) -> DataFrame:
    """Add the attributes parsed from ``legal_description``. Missing attributes are NULL.

    Lists and ranges of lots, blocks, tracts and parcels are normalized to the format ``1,2,4-7``.
    ``description_kind`` is 'metes_and_bounds', 'platted', 'sectional', 'other' or 'missing'. ``plat_name`` is a platted
    description with its parsed attributes removed, falling back to the subdivision. ``courses`` is JSON. ``closure_ft``
    is the distance between the boundary's start and end points, which is close to 0 for a valid deed.
    """
    text = F.col("_text")
    attributes = {
        name: F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)
        for name, pattern in ATTRIBUTE_PATTERNS.items()
    }
    attributes |= {
        name: F.regexp_replace(
            F.regexp_replace(attributes[name], _AND, ","), _THROUGH, "-"
        )
        for name in _LABELLED_ATTRIBUTES
    }
    parsed = members.withColumn(
        "_text", F.upper(null_if_placeholder("legal_description"))
    ).withColumns({**attributes, "_courses": parse_boundary_courses(text)})
    course_count = F.coalesce(F.array_size("_courses"), F.lit(0))
    kind = (
        F.when(text.isNull(), "missing")
        .when(course_count > 0, "metes_and_bounds")
        .when(F.coalesce("lot", "block", "tract", "plat_book").isNotNull(), "platted")
        .when(
            F.coalesce("section", "section_quarter", "parcel").isNotNull(), "sectional"
        )
        .otherwise("other")
    )
    unmatched_text = F.regexp_replace(
        F.regexp_replace(text, "|".join(ATTRIBUTE_PATTERNS.values()), " "),
        r"[\s,;]+",
        " ",
    )
    parsed_plat_name = F.when(
        F.col("description_kind") == "platted",
        F.regexp_substr(unmatched_text, F.lit(r"\S(.*\S)?")),
    )
    east_offset, north_offset = (
        _sum_over_courses(f"feet * {trig_fn}(radians(course.azimuth_degrees))")
        for trig_fn in ("sin", "cos")
    )
    enriched = parsed.withColumn("description_kind", kind).withColumns(
        {
            "plat_name": F.coalesce(
                parsed_plat_name, F.upper(null_if_placeholder("subdivision"))
            ),
            "course_count": course_count,
            "perimeter_ft": F.when(course_count > 0, _sum_over_courses("feet")),
            "closure_ft": F.when(course_count > 0, F.hypot(east_offset, north_offset)),
            "courses": F.when(course_count > 0, F.to_json("_courses")),
        }
    )
    return enriched.drop("_text", "_courses")


def _sum_over_courses(term: str) -> Column:
    return F.expr(f"aggregate(_courses, 0D, (total, course) -> total + course.{term})")
