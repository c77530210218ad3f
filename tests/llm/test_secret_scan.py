import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talekin.llm import queries
from talekin.llm.secret_scan import (
    ALLOW_LIST,
    ScanSettings,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

# All credentials in this file are fake test data.
HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
BASE64_SECRET = "".join(
    random.Random(1).choices(string.ascii_letters + string.digits, k=44)
)
AWS_ACCESS_KEY_ID = "AKIA" + "MADEUP99" * 2

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def known_spans(text):
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_query_matches_reference_regexes_for_known_formats(spark, tmp_path):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd'",
        "=",
        ": ",
        " ",
        '"',
        "😀é\n",
        "short",
    ]
    parts += [HEX_SECRET, HEX_SECRET[:31], "AKIA", AWS_ACCESS_KEY_ID]
    texts = [*EDGE_CASE_TEXTS, "token=secret: abcdefghij", f"😀 {HEX_SECRET} " * 5000]
    texts += ["".join(random.Random(seed).choices(parts, k=30)) for seed in range(300)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_findings(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    rows = collect_by_doc_id(result)
    for doc_id, spans in enumerate(map(known_spans, texts)):
        assert (
            rows[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in rows[doc_id]["spans"].split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == spans
        assert all(
            rows[doc_id][f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_PATTERNS
        )


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    texts = [
        "".join(random.Random(seed).choices("aaabcdef", k=1 + seed))
        for seed in range(50)
    ]
    for row in (
        documents(spark, texts)
        .withColumn("peak", max_window_entropy(F.col("text"), "abcdef", 9))
        .collect()
    ):
        windows = (
            row.text[start : start + 9] for start in range(max(len(row.text) - 8, 1))
        )
        assert row.peak == pytest.approx(max(map(entropy, windows)), abs=1e-9)


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    suspicious = [
        BASE64_SECRET,
        HEX_SECRET.upper(),
        "A" * 300 + BASE64_SECRET + "A" * 300,
    ]
    benign = [
        "9807915762804490123456789",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java/org/quick_brown-fox",
        "3f2b8c1e-9a47-4d6b-b0e5-7c18d2a9f364",
        f"{BASE64_SECRET}EXAMPLE",
        string.ascii_letters + string.digits,
        "xy1" * 20,
        BASE64_SECRET[:19],
    ]
    docs = documents(spark, [f"see {value}." for value in suspicious + benign])
    spans = [
        {span[:3] for span in row.secrets}
        for row in find_secrets(docs).orderBy("doc_id").collect()
    ]
    assert spans == [{("entropy", 4, 4 + len(value))} for value in suspicious] + [
        set()
    ] * len(benign)
    assert not collect_by_doc_id(
        find_secrets(docs, ScanSettings(allow_list=(*ALLOW_LIST, f"^{BASE64_SECRET}$")))
    )[0]["secrets"]


def test_false_negative_rate_is_low_for_every_key_alphabet(spark):
    alphabets = {
        "hex": string.digits + "ABCDEF",
        "mixed": string.ascii_letters + string.digits,
        "lower": string.ascii_lowercase + string.digits,
        "upper": string.ascii_uppercase + string.digits,
        "base32": string.ascii_uppercase + "234567",
        "lower base32": string.ascii_lowercase + "234567",
    }
    rng = random.Random(2)
    max_misses_by_length = {20: 30, 32: 15}
    key_specs = [
        (name, length) for name in alphabets for length in max_misses_by_length
    ] * 1000
    # These keys are fake test data.
    texts = [
        f"see {''.join(rng.choices(alphabets[name], k=length))}."
        for name, length in key_specs
    ]
    redacted = collect_by_doc_id(redact_secrets(documents(spark, texts)))
    miss_counts = Counter(
        spec
        for doc_id, spec in enumerate(key_specs)
        if redacted[doc_id]["text"] != "see [SECRET]."
    )
    assert all(
        count <= max_misses_by_length[length]
        for (_, length), count in miss_counts.items()
    ), miss_counts


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    text_with_secrets = (
        f'😀 token = "{HEX_SECRET}" and {BASE64_SECRET}, {AWS_ACCESS_KEY_ID}'
    )
    long_text = "clean words " * 200_000
    rows = [
        *EDGE_CASE_TEXTS,
        (None, text_with_secrets),
        (20, long_text + HEX_SECRET),
        (20, long_text + HEX_SECRET),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "secrets span start")
    redacted = collect_by_doc_id(redact_secrets(docs))
    assert [
        redacted[doc_id]["text"] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert redacted[None]["text"] == '😀 [SECRET]" and [SECRET], [SECRET]'
    assert (
        redacted[20]["text"] == f"{long_text}[SECRET]"
        and redacted[20]["secrets"] == "clash"
    )
    assert find_secrets(docs).where("size(secrets) = 0").count() == len(EDGE_CASE_TEXTS)
    assert (
        find_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
