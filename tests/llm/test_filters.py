"""Tests for quality rules, decontamination, language ID and toxicity on synthetic texts and insults."""

import random

import pytest

from tallyflow.llm import frames
from tallyflow.llm.decontamination import find_contamination
from tallyflow.llm.language import identify_language, learn_dictionaries
from tallyflow.llm.quality import RULES, apply_quality_rules
from tallyflow.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.made_up import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_overlapping_docs,
    generate_prose,
)
from tests.support import create_dataframe, with_settings

ITEM_SCHEMA = "item_id BIGINT, text STRING"
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYLLABLES = {
    "aa": "ka lo mi ne su ra",
    "bb": "sch ung ei ver ge ach",
    "cc": "ду ша ко ни ве ст",
}


def test_quality_metrics_match_brute_force(spark):
    docs = generate_overlapping_docs(1, 80, "ab😀#   \n", 80)
    docs += [(600, "a " * 8), (601, "a " * 9), (602, "x\n \nx\nx ")]
    metrics = collect_by_id(apply_quality_rules(make_corpus(spark, docs)), *MEASURES)
    assert metrics == {
        doc_id: brute_force.quality_measures(text) for doc_id, text in docs
    }


def test_attributes_each_line_to_first_failed_rule(spark):
    rule_by_line = {
        "Home | News | Sport | Contact": "navigation",
        "  Read more »": "navigation",
        "This site uses cookies.": "boilerplate",
        "© 2020 Made Up Ltd.": "boilerplate",
        "a line in which no sentence ends": "punctuation",
        "BUY!! NOW!! WHILE!! IT!! LASTS.": "punctuation",
        "He asked: “Is it $5, or is it more?”": None,
        "これは文です。": None,
        f"{generate_prose(1, 60)} They changed their privacy policy.": None,
    }
    result = apply_quality_rules(make_corpus(spark, rule_by_line))
    counts = collect_by_id(result, *(f"n_{rule}_lines" for rule in RULES))
    assert counts == {
        i: tuple(failed_rule == r for r in RULES)
        for i, failed_rule in enumerate(rule_by_line.values())
    }


def test_rejects_document_when_too_much_text_is_removed(spark):
    body = generate_prose(1, 27)
    menu = "One | Two | Three"
    repeats = " ".join(f"r{i}" for i in range(15))
    docs = [
        f"{menu}\n\n{body}",
        "\n".join([body, *(f"{n} | {n}b | {n}c | x" for n in range(30))]),
    ]
    docs += [
        generate_prose(2, 19),
        generate_prose(2, 20),
        *(f"{repeats} {generate_prose(3, n)} {repeats}" for n in (70, 69)),
    ]
    result = apply_quality_rules(make_corpus(spark, docs))
    expected = [(False, True), (False, False), (True, False), (False, True)]
    assert collect_by_id(result, "base_failed", "kept") == dict(
        enumerate(expected + expected[:1:-1])
    )
    assert collect_by_id(result, "clean_text", "lost_share")[0] == (
        body,
        len(menu) / len(menu + body),
    )


@pytest.mark.parametrize(
    "width, containment, broadcast_bytes", [(13, 1.0, 10**6), (8, 0.5, 0)]
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, width, containment, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    docs = generate_overlapping_docs(width, 50, "aAbÉé, _", 90) + [
        (600, "Q r"),
        (601, "z"),
        (602, "r q_R"),
    ]
    items = [(i, text[20:110]) for i, (_, text) in enumerate(docs[:14])]
    items += [
        (20, "q-r"),
        (20, "Z"),
        (21, None),
        (22, "?!"),
        (None, "one"),
        *[(23, "q r")] * 2,
    ]
    benchmark = create_dataframe(spark, items, ITEM_SCHEMA)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = find_contamination(
            make_corpus(spark, docs), benchmark, width, containment
        )
        actual = collect_by_id(result, "n_words", "n_hit", "item_ids")
    assert actual == brute_force.contamination(docs, items, width, containment)


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = " ".join(f"q{i}" for i in range(13))
    docs = [f"{item} {'x ' * 247}", f"{item} {'x ' * 248}", item.replace("q12", "")]
    result = find_contamination(
        make_corpus(spark, docs), create_dataframe(spark, [(1, item)], ITEM_SCHEMA)
    )
    actual = collect_by_id(result, "hit_spans", "contaminated")
    assert actual == {0: ([(0, 13)], True), 1: ([(0, 13)], False), 2: ([], False)}


def test_empty_benchmark_yields_no_contamination(spark):
    result = find_contamination(
        make_corpus(spark, ["a b"]), create_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert collect_by_id(result, "n_words", "item_ids", "contaminated") == {
        0: (2, [], False)
    }


def make_language_corpus(spark, doc_ids, n_words):
    langs = [list(SYLLABLES)[doc_id % 3] for doc_id in doc_ids]
    rows = [
        (doc_id, generate_prose(doc_id, n_words, SYLLABLES[lang]), lang)
        for doc_id, lang in zip(doc_ids, langs)
    ]
    return create_dataframe(spark, rows, f"{DOC_SCHEMA}, lang STRING")


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    training = make_language_corpus(spark, range(91), 80)
    dictionaries = learn_dictionaries(training, sample_documents=20)
    held_out = identify_language(
        make_language_corpus(spark, range(100, 190), 6), dictionaries
    )
    assert held_out.filter("lang != lang_pred OR rejected").isEmpty()

    edge_cases = make_corpus(
        spark, [None, "12 + 34", "ελληνικά γράμματα", "KALO!! MINE!! " * 50]
    )
    predictions = collect_by_id(
        identify_language(edge_cases, dictionaries), "lang_pred", "rejected"
    )
    assert predictions == {
        0: ("und", True),
        1: ("und", True),
        2: ("aa", True),
        3: ("aa", False),
    }


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", True)), ("aa", ("aa", False))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = create_dataframe(
        spark,
        [(0, generate_prose(1, 30), lang), (1, generate_prose(1, 30), None)],
        f"{DOC_SCHEMA}, lang STRING",
    )
    result = identify_language(docs, learn_dictionaries(docs))
    assert collect_by_id(result, "lang_pred", "rejected") == {0: expected, 1: expected}


def test_identifies_language_of_varied_multi_megabyte_text(spark):
    syllable_parts = {
        "aa": ("k l m n s r t v", "a o i u e"),
        "bb": ("sch g v b d z w f", "ei ü en ach er"),
    }
    syllables = {
        lang: " ".join(
            onset + rhyme for onset in onsets.split() for rhyme in rhymes.split()
        )
        for lang, (onsets, rhymes) in syllable_parts.items()
    }
    rows = [
        (i, generate_prose(i, 300, syllables[lang]), lang)
        for i, lang in enumerate([*syllable_parts] * 40)
    ]
    dictionaries = learn_dictionaries(
        create_dataframe(spark, rows, f"{DOC_SCHEMA}, lang STRING")
    )

    body = generate_prose(100, 400_000, syllables["bb"])
    other_lang_text = generate_prose(101, 10_000, syllables["aa"])
    letters_only = "".join(filter(str.isalpha, body))
    docs = make_corpus(
        spark,
        [
            body[:16_000],
            body,
            f"{other_lang_text} {body} {other_lang_text}",
            letters_only,
        ],
    )
    predictions = collect_by_id(
        identify_language(docs, dictionaries), "lang_pred", "rejected", "margin"
    )
    assert [predictions[i][:2] for i in range(4)] == [("bb", False)] * 4
    assert predictions[1][2] == pytest.approx(predictions[0][2], rel=0.2)


def test_ignores_long_non_letter_runs_without_splitting_words(spark):
    dictionaries = learn_dictionaries(make_language_corpus(spark, range(30), 80))
    words = "verschung geach eiver"
    filler = "1😀\n" * 20_000
    cross_boundary_text = words.replace(" eiver", " " * 15_983 + "eiver")
    docs = make_corpus(
        spark,
        [
            words,
            " " * 15_996 + words,
            filler + words + filler,
            filler,
            cross_boundary_text,
        ],
    )
    predictions = collect_by_id(
        identify_language(docs, dictionaries), "lang_pred", "rejected", "margin"
    )
    assert predictions[0][:2] == ("bb", False)
    assert predictions == {
        0: predictions[0],
        1: predictions[0],
        2: predictions[0],
        3: ("und", True, 0.0),
        4: predictions[0],
    }


def test_flags_misspelled_insults_but_not_quotations(spark):
    expected_by_text = {
        "You are a numbskull.": True,
        "you nmbskul": True,
        "what a l0s3r": True,
        "such a lo*er": True,
        "looooser": True,
        'The witness said "you are a numbskull" and left.': False,
        "> you loser\nPlease be kind.": False,
        "The word numbskull is an old insult.": False,
        "Come closer, you.": False,
        "You have a scam call.": False,
    }
    model = ToxicityModel.of_terms(["Numbskull", "loser", "scum"], ordinary=["closer"])
    scores = collect_by_id(
        score_toxicity(make_corpus(spark, expected_by_text), model), "score"
    )
    assert {
        text: scores[i][0] >= 0.5 for i, text in enumerate(expected_by_text)
    } == expected_by_text


def test_learned_lexicon_generalizes_despite_duplicate_training_docs(spark):
    rng = random.Random(1)
    insults = ["blorfwit", "snagglehead", "grumpkin"]

    def make_text(doc_id, transform=str):
        terms = [
            transform(rng.choice(insults)) if doc_id % 5 == 0 else "" for _ in range(2)
        ]
        return f"{generate_prose(doc_id, 20)} {terms[0]} {generate_prose(-doc_id, 9)} {terms[1]}"

    training = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    training += [
        (doc_id, "a harmless rarity and a blorfwit") for doc_id in range(300, 500, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in training] + [
        (1, None),
        (None, 1),
        (2, 0),
    ]
    model = learn_toxicity(
        make_corpus(spark, training), create_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert set(model.terms) == set(insults)

    held_out = [
        (doc_id, make_text(doc_id, lambda word: word[:3] + word[4:]))
        for doc_id in range(1000, 1100)
    ]
    scores = collect_by_id(score_toxicity(make_corpus(spark, held_out), model), "score")
    assert {doc_id for doc_id, (score,) in scores.items() if score >= 0.5} == set(
        range(1000, 1100, 5)
    )


def make_toxicity_dataset(spark, n_insults, n_lookalikes):
    """Generate synthetic insults, benign words at edit distance 1, and their documents and labels."""
    rng = random.Random(2)
    letters = "bcdfghjkmnpqrvwxz"
    insults = {"".join(rng.sample(letters, 8)) for _ in range(n_insults)}
    variants = {
        w[:i] + vowel + w[i + 1 :]
        for w in insults
        for i in range(8)
        for vowel in "aeiouy"
    }
    benign_words = rng.sample(sorted(variants), n_lookalikes)
    texts = [" ".join(rng.sample(sorted(insults), len(insults))) for _ in range(16)]
    texts += [" ".join(benign_words[i::16]) for i in range(16)]
    labels = create_dataframe(
        spark, [(i, int(i < 16)) for i in range(32)], LABEL_SCHEMA
    )
    return insults, set(benign_words), make_corpus(spark, texts), labels


def test_large_lexicon_retains_all_terms_and_lookalikes(spark):
    insults, benign_words, docs, labels = make_toxicity_dataset(spark, 5_200, 220_000)
    model = learn_toxicity(docs, labels)
    assert (len(model.terms), len(model.ordinary)) == (len(insults), len(benign_words))
    assert (set(model.terms), model.ordinary) == (insults, benign_words)
    scored = score_toxicity(
        make_corpus(spark, [" ".join(insults), " ".join(benign_words)]), model
    )
    assert collect_by_id(scored, "n_terms") == {0: (len(insults),), 1: (0,)}


@pytest.mark.parametrize("n_insults, n_lookalikes", [(40, 0), (20, 25)])
def test_raises_when_lexicon_exceeds_broadcast_limit(
    spark, monkeypatch, n_insults, n_lookalikes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1_000)
    _, _, docs, labels = make_toxicity_dataset(spark, n_insults, n_lookalikes)
    with pytest.raises(ValueError, match="too large to broadcast"):
        learn_toxicity(docs, labels)


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    model = learn_toxicity(docs, create_dataframe(spark, [], LABEL_SCHEMA))
    assert all(
        0 < score < 0.5
        for (score,) in collect_by_id(score_toxicity(docs, model), "score").values()
    )
