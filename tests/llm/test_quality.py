import random
from collections import Counter

from tests.llm.corpora import (
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    split_on_whitespace,
    with_edge_case_rows,
)
from tickerloom.llm.quality import Rule, apply_quality_rules


def expected_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    rows = with_edge_case_rows(
        make_document_rows(
            [*texts, "a a a a", "a a a", generate_prose(1, 100_000), "x " * 100_000]
        )
    )
    actual = collected(apply_quality_rules(create_documents_df(spark, rows)))
    assert to_multiset(actual) == to_multiset(rows)
    for row in actual:
        assert row["counts"].items() >= expected_counts(row["text"]).items()
        assert row["kept"] == (not row["broken_rules"])


def test_each_rule_flags_its_low_quality_example(spark):
    # Synthetic texts, each deliberately corrupted to violate the named rule.
    clean_text = generate_prose(2, 240)
    lines = clean_text.split("\n")
    invalid_text_by_rule = {
        "length": generate_prose(2, 49),
        "word_length": " ".join(
            word if len(word) < 5 else word * 3 for word in clean_text.split(" ")
        ),
        "symbols": clean_text.replace("a", "a#"),
        "stop_words": " ".join(word for word in clean_text.split() if len(word) > 4),
        "repeated_words": " ".join(clean_text.split() * 2),
        "repeated_lines": clean_text
        + "".join(f"\nmenu\n{generate_prose(i, 9)}\nhome" for i in range(30)),
        "short_lines": clean_text.replace(" the ", "\nthe ").replace(" ", "\n"),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.. " for line in lines),
    }
    rows = make_document_rows(
        [clean_text, generate_prose(3, 50), *invalid_text_by_rule.values()]
    )
    actual = collected(apply_quality_rules(create_documents_df(spark, rows)))
    violations_by_text = {row["text"]: row["broken_rules"] for row in actual}
    assert sorted(row["doc_id"] for row in actual if row["kept"]) == [0, 1]
    assert [
        name
        for name, text in invalid_text_by_rule.items()
        if name not in violations_by_text[text]
    ] == []


def test_unknown_languages_and_undefined_ratios_pass_rules(spark):
    rows = make_document_rows(["x z", "x z", None])
    rows[1]["lang"] = "fi"
    rules = [Rule("stop_words", "n_stop_words", "n_words", low=0.1)]
    actual = collected(apply_quality_rules(create_documents_df(spark, rows), rules))
    assert to_multiset(actual, "doc_id", "kept") == {
        (0, False): 1,
        (1, True): 1,
        (2, True): 1,
    }
    assert (
        apply_quality_rules(create_documents_df(spark, rows), []).filter("kept").count()
        == 3
    )


def test_plan_has_no_shuffle_or_python_udf(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = apply_quality_rules(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Exchange", "Generate", "Python", "Arrow") if node in plan
    ]
