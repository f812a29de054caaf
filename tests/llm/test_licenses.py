import random
import re

from docfolio.llm.licenses import LICENSE_PHRASES, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


def detect_notices(spark, texts: list[str], **options) -> list[list[tuple]]:
    scanned_rows = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (notice.label, row.text[notice.start : notice.end], notice.edits)
            for notice in row.notices
        ]
        for row in scanned_rows
    ]


def min_edit_distance(notice: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for notice_char in notice:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (text_char != notice_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def test_exact_phrases_match_python_reference(spark):
    texts = [
        "MIT License",
        "submit license",
        "mit_license, mit\n\tlicense2 MIT-LICENSE",
        "émit license mit licenseé",
    ]
    texts += [
        "mİt license",
        f"{generate_prose(400_000, 1)} General Public License; Apache License",
    ]
    scanned_rows = scan_licenses(
        documents(
            spark, [*EDGE_CASE_ROWS, *enumerate(texts)], clashing="n_words Phrases"
        )
    ).collect()
    assert len(scanned_rows) == len(EDGE_CASE_ROWS) + len(texts)
    for row in scanned_rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row.text or "").encode().lower().decode(),
        )
        expected = [
            (label, start)
            for start in range(len(words))
            for phrase, label in LICENSE_PHRASES.items()
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        assert (row.n_words, list(map(tuple, row.phrases))) == (len(words), expected)


def test_fuzzy_matching_finds_misspelled_notices_and_spans(spark):
    # The misspellings are intentional test data.
    texts = [
        "🙂 é\n * Lisenced under the\n * Apache License.",
        "© Al rights reserved! GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0.",
        "All wrongs reversed",
        generate_prose(5_000, 1),
    ]
    assert detect_notices(spark, texts) == [
        [("apache", "Lisenced under the\n * Apache License", 2)],
        [
            ("proprietary", "Al rights reserved", 1),
            ("lgpl", "GNU Lesser General Public License", 0),
        ],
        [("cc-by-nc", "Licensed under CC BY-NC", 0)],
        [],
        [],
    ]


def test_seed_based_search_matches_brute_force_edit_distance(spark):
    notice = "permission is hereby granted free of charge"
    rng = random.Random(1)
    texts = []
    for seed in range(300):
        mutated_chars = list(notice)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(mutated_chars))
            mutated_chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "x", "é"]
            )
        prefix, suffix = (
            re.sub(r"\W+", " ", generate_prose(rng.choice([0, 5]), seed))
            for _ in range(2)
        )
        texts.append(" ".join(f"{prefix} {''.join(mutated_chars)} {suffix}".split()))
    for text, matches in zip(
        texts, detect_notices(spark, texts, notices={"mit": [notice]})
    ):
        edits = min_edit_distance(notice, text)
        assert [count for _, _, count in matches] == [edits] * (edits <= 3), text


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
