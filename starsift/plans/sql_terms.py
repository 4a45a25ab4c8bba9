"""DuckDB SQL fragments shared across queries."""


def strip_whitespace(text: str) -> str:
    """Return an expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x1c-\x1f\x85\pZ]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def lowercase(text: str) -> str:
    """Return a full Unicode lowercasing expression. DuckDB's ``lower`` doesn't handle dotted I or final sigma."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g'))"


def tokenize(text: str = "text") -> str:
    """Return an expression that splits text into a list of lowercase tokens."""
    return rf"[{lowercase('run')} FOR run IN regexp_extract_all(coalesce({text}, ''), '\pL+')]"


def _parse_records(table: str, fields: str, extra_columns: str = "") -> str:
    return f"""(
        SELECT line_id, file_name,
               CASE WHEN record IS NOT NULL THEN 'parsed' WHEN {strip_whitespace("line")} = '' THEN 'blank'
                    ELSE 'malformed' END AS status,
               {", ".join(f"record ->> '{field}' AS {field}" for field in fields.split())} {extra_columns}
        FROM (SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN try_cast(line AS JSON) END AS record
              FROM {table}))"""


REVIEW_RECORDS = _parse_records(
    "review_lines",
    "review_id user_id business_id date text",
    r""", CASE WHEN json_type(record, 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR regexp_full_match(record ->> 'stars', '-?\d+(\.\d+)?')
               THEN try_cast(record ->> 'stars' AS DOUBLE) END AS stars""",
)
BUSINESS_RECORDS = _parse_records("business_lines", "business_id name city categories")
DUMP_REVIEWS = f"(FROM {REVIEW_RECORDS} WHERE status = 'parsed')"
DUMP_BUSINESSES = f"(FROM {BUSINESS_RECORDS} WHERE status = 'parsed')"

STOPWORDS = f"(SELECT {strip_whitespace('word')} AS word FROM stopwords)"
REVIEW_YEAR = r"nullif(regexp_extract(date, '^\d{4}'), '')"
WRITTEN_AT = r"""CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                       AND date >= '0001' THEN try_cast(date AS TIMESTAMP) END"""
CUSTOM_HASH = (
    "coalesce(ascii(substr(business_id, length(business_id) // 2 + 1, 1)) * 22 // 7, 0)"
)
EDGES = "(SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"
LATEST_FIRST_ORDER = (
    "received_at DESC, stars DESC, text DESC, date DESC, user_id DESC, business_id DESC"
)
CURRENT_REVIEWS = f"""(
    SELECT *, count(*) OVER (PARTITION BY review_id) AS n_deliveries FROM reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {LATEST_FIRST_ORDER}) = 1)"""


def filtered_words(reviews: str = "reviews") -> str:
    """Return a subquery that explodes reviews into one row per ``word`` occurrence, excluding stopwords."""
    return f"(FROM (SELECT *, unnest({tokenize()}) AS word FROM {reviews}) ANTI JOIN {STOPWORDS} USING (word))"


def items(businesses: str = "businesses") -> str:
    """Return a subquery that explodes listings into one row per ``category``, keeping empty and duplicate values."""
    return f"""(
        SELECT *, {strip_whitespace("item")} AS category
        FROM (SELECT business_id, city, unnest(split(categories, ',')) AS item,
                     generate_subscripts(split(categories, ','), 1)::INT AS position
              FROM {businesses}))"""


def category_sets(businesses: str = "businesses") -> str:
    """Return a subquery of the distinct non-empty categories for each non-null business ID."""
    return f"""(
        SELECT DISTINCT business_id, category FROM {items(businesses)}
        WHERE business_id IS NOT NULL AND category <> '')"""


def rating_pairs(reviews: str = "reviews", category_items: str = items()) -> str:
    """Return a subquery joining reviews with finite stars to their categories, null-safe on ``business_id``."""
    return f"""(
        SELECT r.*, i.city, i.category
        FROM {reviews} r JOIN {category_items} i ON r.business_id IS NOT DISTINCT FROM i.business_id
        WHERE isfinite(r.stars))"""


def position(metric: str, tiebreaker: str, partition_by: str = "") -> str:
    """Return the ``position`` expression, ranking by ``metric`` descending, then by ``tiebreaker`` with nulls first."""
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"row_number() OVER ({partition} ORDER BY {metric} DESC, {tiebreaker} NULLS FIRST)::INT AS position"


def summary(reviews: str, tokens: str) -> str:
    """Return the review summary query, with 2018 as the target year and the top ten users and words."""
    return f"""
    WITH users AS (SELECT user_id, count(*) AS n FROM {reviews} GROUP BY ALL),
         words AS (SELECT word, count(*) AS n FROM {tokens} GROUP BY ALL)
    SELECT 'A' AS section, 1 AS position, NULL::VARCHAR AS name, count(*) AS n FROM {reviews}
    UNION ALL SELECT 'B', 1, NULL, count(*) FROM {reviews} WHERE left(date, 4) = '2018'
    UNION ALL SELECT 'C', 1, NULL, count(*) FROM users
    UNION ALL SELECT 'D', {position("n", "user_id")}, user_id, n FROM users QUALIFY position <= 10
    UNION ALL SELECT 'E', {position("n", "word")}, word, n FROM words QUALIFY position <= 10"""


def round_half_even(mean: str) -> str:
    """Return an expression that rounds the exact binary value to one decimal place, ties to even."""
    return f"printf('%.1f', {mean})::DOUBLE"


def round_half_up(mean: str) -> str:
    """Return an expression that rounds the shortest decimal form to one decimal place, ties away from zero."""
    return f"round({mean}::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE"


def top_categories_by_exact_mean(reviews: str, businesses: str, k: int) -> str:
    """Return a query for the top ``k`` categories by unrounded mean rating (the standard rules)."""
    return f"""
    SELECT {position("mean", "category")}, category, {round_half_even("mean")} AS avg_stars
    FROM (SELECT category, avg(stars) AS mean FROM {rating_pairs(reviews, items(businesses))} GROUP BY ALL)
    QUALIFY position <= {k}"""


def top_categories_by_rounded_mean(reviews: str, businesses: str, k: int) -> str:
    """Return a query for the top ``k`` categories by rounded mean, ignoring trailing commas in category lists."""

    def trim(text: str) -> str:
        return rf"regexp_replace({text}, '^[\x00- ]+|[\x00- ]+$', '', 'g')"

    category_items = f"""(
        SELECT business_id, city, {trim("unnest(split(rtrim(list, ','), ','))")} AS category
        FROM (SELECT *, {trim("categories")} AS list FROM {businesses})
        WHERE NOT regexp_full_match(list, ',+'))"""
    return f"""
    SELECT {position("avg_stars", "category")}, *
    FROM (SELECT category, {round_half_up("avg(stars)")} AS avg_stars FROM {rating_pairs(reviews, category_items)} GROUP BY ALL)
    QUALIFY position <= {k}"""
