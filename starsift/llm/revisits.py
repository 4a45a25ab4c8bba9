"""Resolve "not modified" revisit records in a web archive to the content of their original responses.

When a server answers a crawler's conditional request with 304, the WARC file stores a revisit record with no payload.
The payload is taken from the latest earlier full response for the same URL, provided that the validators match. The
headers come from the same response and are updated following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.documents import text_or_empty
from starsift.operators.salting import Salt
from starsift.operators.timeline import with_previous
from starsift.sources.scratch import keeps_only_result, materialize

# Headers that a 304 must not update: those that describe the stored payload, and hop-by-hop headers.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)
# Query parameters used only for referral tracking.
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|fbclid|gclid)(?:=|$)"
_URL_PATTERN = r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://([^/?#\s>]+)([^?#\s>]*)\??([^#\s>]*)(?:#.*|>?\s*)$"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit, with ``record_id``, ``url``, ``date``, ``status``, ``response_id``,
    ``response_date``, ``headers`` and ``payload``.

    ``records`` holds the three parts of each WARC record: the text blocks ``warc_headers`` and ``http_headers``, each
    including its start line, and the ``payload``. Other columns are ignored. A full response has HTTP status 200, a
    record id and no WARC-Truncated field. Each revisit is matched to the latest strictly earlier full response with the
    same :func:`canonical_url`, with ties broken by the greatest id. Its ``status`` is the first that applies:

    - ``other_profile``: the revisit's profile is not server-not-modified.
    - ``invalid``: its URL or date is missing or cannot be parsed.
    - ``no_earlier_response``.
    - ``validator_mismatch``: the payload digests differ, or the response does not match the revisit's ETag (or its
      Last-Modified, if it has no ETag). A weak response ETag only matches a weak revisit ETag. There is no fallback to
      older responses.
    - ``resolved``: the only status that populates ``payload`` and ``headers``, a list of (lowercased ``name``,
      ``value``) pairs.

    Null header blocks are treated as empty, and a null payload stays null. Duplicate revisits produce duplicate rows,
    while responses are deduplicated. Only headers are sorted; payloads are joined afterwards, and a URL may have any
    number of records.
    """
    matched = _match_revisits_to_responses(records)
    resolved = matched.filter(F.isnotnull("version"))
    unresolved = matched.filter(F.isnull("version"))
    salt = Salt.measure(resolved, "version")
    responses = records.filter(_is_full_response()).select(
        _record_version().alias("version"), "payload"
    )
    # Deduplicate responses on the join keys so that the aggregation and the join share one shuffle of the payloads.
    payloads = (
        salt.replicate(responses)
        .groupBy(salt.join_keys)
        .agg(F.max("payload").alias("payload"))
    )
    with_payloads = (
        salt.spread(resolved, by="row")
        .join(payloads, salt.join_keys)
        .select(*matched.columns, "payload")
    )
    return with_payloads.unionByName(unresolved, allowMissingColumns=True).drop(
        "version", "row"
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that URLs for the same page compare equal. Return null if it is not an absolute URL.

    The scheme and host are lowercased and an empty path becomes ``/``. The default port, fragment and tracking
    parameters are removed, and the remaining parameters are sorted.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat_ws("://", scheme, host)),
        r"^(?:(http:.*):80|(https:.*):443)$",
        "$1$2",
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base = F.concat(origin, F.coalesce(F.nullif(path, F.lit("")), F.lit("/")))
    return F.when(
        scheme != "",
        F.rtrim(
            F.concat_ws("?", base, F.array_join(F.sort_array(params), "&")), F.lit("?")
        ),
    )


@keeps_only_result
def _match_revisits_to_responses(records: DataFrame) -> DataFrame:
    """Return each revisit with its status, merged headers and the ``version`` of the response that resolves it."""
    is_revisit = F.lower(_get_header_field("warc_headers", "WARC-Type")) == "revisit"
    parsed = records.filter(is_revisit | _is_full_response()).select(
        canonical_url(_get_header_field("warc_headers", "WARC-Target-URI")).alias(
            "url"
        ),
        _get_header_field("warc_headers", "WARC-Date")
        .try_cast("timestamp")
        .alias("date"),
        (~is_revisit).alias("is_response"),
        _record_version().alias("version"),
        _get_header_field("warc_headers", "WARC-Payload-Digest").alias("digest"),
        _get_header_field("warc_headers", "WARC-Profile")
        .rlike("/server-not-modified>?$")
        .alias("is_not_modified"),
        "http_headers",
    )
    is_valid = F.isnotnull("url") & F.isnotnull("date")
    candidate = F.when(
        F.col("is_response") & is_valid,
        F.struct("version", "date", "digest", "http_headers"),
    )
    timeline = materialize(
        parsed.withColumn("row", F.monotonically_increasing_id())
    ).withColumn("offered", candidate)
    # On equal timestamps revisits sort before responses, so they only match strictly earlier responses.
    matched = with_previous(
        timeline, "offered", ["url"], ["date", "is_response", "version", "row"]
    )

    status = (
        F.when(~F.col("is_not_modified").eqNullSafe(True), "other_profile")
        .when(~is_valid, "invalid")
        .when(F.isnull("previous"), "no_earlier_response")
        .when(~_validators_agree(), "validator_mismatch")
        .otherwise("resolved")
    )
    is_resolved = F.col("status") == "resolved"
    was_compared = is_resolved | (F.col("status") == "validator_mismatch")
    return (
        matched.filter(~F.col("is_response"))
        .withColumn("status", status)
        .select(
            *("row", "version.record_id", "url", "date", "status"),
            F.when(was_compared, F.col("previous.version.record_id")).alias(
                "response_id"
            ),
            F.when(was_compared, F.col("previous.date")).alias("response_date"),
            F.when(
                is_resolved, _merge_headers("previous.http_headers", "http_headers")
            ).alias("headers"),
            F.when(is_resolved, F.col("previous.version")).alias("version"),
        )
    )


def _get_header_field(headers_col: str, name: str) -> Column:
    """Return the first value of a header field, or null if it is missing or empty."""
    value = F.regexp_extract(headers_col, rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])", 1)
    return F.nullif(value, F.lit(""))


def _is_full_response() -> Column:
    return (
        F.col("http_headers").rlike(r"^HTTP/\S+ +200\b")
        & (F.lower(_get_header_field("warc_headers", "WARC-Type")) == "response")
        & F.isnull(_get_header_field("warc_headers", "WARC-Truncated"))
        & F.isnotnull(_get_header_field("warc_headers", "WARC-Record-ID"))
    )


def _record_version() -> Column:
    """Build a key from the record id and a hash of the headers, to distinguish records that share an id."""
    key = F.struct(
        _get_header_field("warc_headers", "WARC-Record-ID"),
        F.xxhash64("warc_headers", "http_headers"),
    )
    # Match the materialized version's type exactly: a cast in the join would shuffle the payloads a second time.
    return key.cast("struct<record_id: string, headers_hash: bigint>")


def _validators_agree() -> Column:
    etag, stored_etag = (
        _get_header_field(col, "ETag")
        for col in ("http_headers", "previous.http_headers")
    )
    mtime, stored_mtime = (
        _get_header_field(col, "Last-Modified")
        for col in ("http_headers", "previous.http_headers")
    )
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    is_match = (
        F.when(etag.isNotNull(), etag_matches)
        .when(mtime.isNotNull(), mtime == stored_mtime)
        .otherwise(True)
    )

    digest = F.lower("digest")
    stored_digest = F.lower("previous.digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    return is_match.eqNullSafe(True) & ~(
        same_algorithm & (digest != stored_digest)
    ).eqNullSafe(True)


def _parse_headers(headers_col: str) -> Column:
    unfolded = F.regexp_replace(text_or_empty(headers_col), r"\r?\n[ \t]+", " ")

    def parse_line(line: Column) -> Column:
        name, value = (F.split(line, ":", 2)[i] for i in (0, 1))
        return F.struct(
            F.lower(name).alias("name"), F.btrim(value, F.lit(" \t")).alias("value")
        )

    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_line
    )


def _merge_headers(stored_col: str, revisit_col: str) -> Column:
    """Return the stored headers that the 304 does not update, followed by the updates.

    Headers in ``FIXED_HEADERS`` or listed in the 304's Connection header are never updated.
    """
    hop_by_hop = F.split(
        F.lower(F.coalesce(_get_header_field(revisit_col, "Connection"), F.lit(""))),
        r"\s*,\s*",
    )
    updates = F.filter(
        _parse_headers(revisit_col),
        lambda new: ~new["name"].isin(*FIXED_HEADERS)
        & ~F.array_contains(hop_by_hop, new["name"]),
    )

    def apply_updates(fields: Column) -> Column:
        unchanged = F.filter(
            _parse_headers(stored_col),
            lambda old: ~F.array_contains(fields["name"], old["name"]),
        )
        return F.concat(unchanged, fields)

    # Bind the updates to a lambda argument so that they are evaluated once rather than once per stored header.
    return F.transform(F.array(updates), apply_updates)[0]
