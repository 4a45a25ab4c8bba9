import random

from starsift.llm.revisits import canonical_url, resolve_revisits
from tests.helpers import assert_same_rows, evaluate, rows
from tests.llm.corpora import table, with_clashing_columns

# All WARC records in this module are synthetic.
RECORD_SCHEMA = "warc_headers string, http_headers string, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_record(kind, name, url, offset_seconds, http_lines, payload=None, **fields):
    date = f"2024-03-10T07:{offset_seconds // 60:02d}:{offset_seconds % 60:02d}Z"
    fields = {"Type": kind, "Record_ID": name, "Target_URI": url, "Date": date} | fields
    warc_lines = [
        "WARC/1.1",
        *(
            f"WARC-{field.replace('_', '-')}: {value}"
            for field, value in fields.items()
        ),
    ]
    return "\r\n".join(warc_lines), "\r\n".join(http_lines), payload


def make_response(name, url, offset_seconds, *headers, status=200, **fields):
    return make_record(
        "response",
        name,
        url,
        offset_seconds,
        [f"HTTP/1.1 {status} X", *headers],
        name.encode(),
        **fields,
    )


def make_revisit(name, url, offset_seconds, *headers, **fields):
    http_lines = ["HTTP/1.1 304 Not Modified", *headers]
    return make_record(
        "revisit",
        name,
        url,
        offset_seconds,
        http_lines,
        **{"Profile": REVISIT_PROFILE} | fields,
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "<https://example.com:443/A/b/>": "https://example.com/A/b/",
        "https://example.com:80/?gclid=1": "https://example.com:80/",
        "example.com/page": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, canonical_url, cases) == list(cases.values())


def test_assigns_resolution_statuses(spark):
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    last_modified = "Last-Modified: Fri, 01 Mar 2024 00:00:00 GMT"
    records = [
        *[
            make_response(
                "a1", url_a, 10, 'ETag: "1"', last_modified, Payload_Digest="sha1:AAA"
            )
        ]
        * 2,
        make_response("a2", url_a, 20, 'etag: W/"2"'),
        make_response("failed", url_a, 12, status=503),
        make_response("cut", url_a, 13, Truncated="length"),
        make_response("b1", url_b, 10),
        (*make_response("b2", url_b, 10)[:2], None),
        (None, None, b"nothing"),
    ]
    cases = [
        (make_revisit("too early", url_a, 10), "no_earlier_response", None, None),
        (
            make_revisit("same tag", "HTTP://A.example#x", 15, 'ETag: "1"'),
            "resolved",
            "a1",
            b"a1",
        ),
        (make_revisit("weak tag", url_a, 15, 'ETag: W/"1"'), "resolved", "a1", b"a1"),
        (
            make_revisit(
                "same date", url_a, 20, last_modified, Payload_Digest="sha256:BBB"
            ),
            "resolved",
            "a1",
            b"a1",
        ),
        (
            make_revisit("other date", url_a, 15, last_modified.replace("Mar", "Nov")),
            "validator_mismatch",
            "a1",
            None,
        ),
        (
            make_revisit(
                "other digest", url_a, 15, 'ETag: "1"', Payload_Digest="sha1:BBB"
            ),
            "validator_mismatch",
            "a1",
            None,
        ),
        (
            make_revisit("replaced tag", url_a, 30, 'ETag: "1"'),
            "validator_mismatch",
            "a2",
            None,
        ),
        (
            make_revisit("strong against weak", url_a, 30, 'ETag: "2"'),
            "validator_mismatch",
            "a2",
            None,
        ),
        *[(make_revisit("tie", url_b, 30), "resolved", "b2", None)] * 2,
        (
            (make_revisit("no headers", url_a, 30)[0], None, None),
            "resolved",
            "a2",
            b"a2",
        ),
        (make_revisit("no url", "", 30), "invalid", None, None),
        (make_revisit("no date", url_a, 30, Date="yesterday"), "invalid", None, None),
        (
            make_revisit("by digest", url_a, 30, Profile="identical-payload-digest"),
            "other_profile",
            None,
            None,
        ),
    ]
    records_df = table(spark, RECORD_SCHEMA, records + [case[0] for case in cases])
    result_df = resolve_revisits(
        with_clashing_columns(records_df, "url", "version", "status", "previous")
    )
    record_ids = (case[0][0].split("\r\n")[2].partition(": ")[2] for case in cases)
    expected = [(record_id, *case[1:]) for record_id, case in zip(record_ids, cases)]
    assert_same_rows(
        result_df.select("record_id", "status", "response_id", "payload"), expected
    )
    assert not rows(resolve_revisits(records_df.limit(0)))


def test_only_permitted_headers_are_updated(spark):
    url = "http://a.example/"
    body = b"\xff" * 3_000_000
    stored_headers = [
        "Content-Length: 5",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Link: <a>,",
        "\t<b>",
    ]
    revisit_headers = [
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Date: 07:00:00",
    ]
    records = [
        (*make_response("full", url, 1, *stored_headers)[:2], body),
        make_revisit("again", url, 2, *revisit_headers),
    ]
    (resolved,) = resolve_revisits(table(spark, RECORD_SCHEMA, records)).collect()
    assert resolved.payload == body
    assert [": ".join(header) for header in resolved.headers] == [
        "content-length: 5",
        "x-hop: old",
        "link: <a>, <b>",
        "set-cookie: c",
        "date: 07:00:00",
    ]


def test_resolves_skewed_url_across_partitions(spark, as_if_large):
    rng = random.Random(14)
    captures = [
        (
            f"r{n:04d}",
            f"http://a.example/{max(0, rng.randrange(-40, 20))}",
            rng.randrange(3_600),
        )
        for n in range(2_000)
    ]
    responses, revisits = captures[:40], captures[40:]
    records = [
        *(make_response(*capture) for capture in responses),
        *(make_revisit(*capture) for capture in revisits),
    ]
    expected = [
        (
            record_id,
            max(
                (
                    (ts, response_id)
                    for response_id, response_url, ts in responses
                    if response_url == url and ts < revisit_ts
                ),
                default=(0, None),
            )[1],
        )
        for record_id, url, revisit_ts in revisits
    ]
    assert_same_rows(
        resolve_revisits(table(spark, RECORD_SCHEMA, records)).select(
            "record_id", "response_id"
        ),
        expected,
    )
