"""Test the grammar on hand-written clauses and training on held-out data. Toxic text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from wardstar.llm.toxicity import (
    TOKEN_PATTERN,
    ToxicityModel,
    drop_toxic,
    match_block,
    score_toxicity,
    tokenize,
)
from wardstar.llm.toxicity_grammar import Grammar, score_clauses
from wardstar.llm.toxicity_training import train_toxicity
from wardstar.llm.transducers import Transducer

TRANSDUCER = Grammar().transducer()


def transduce(transducer, symbols):
    state, outputs, total_weight = 0, [], 1
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        total_weight *= weight
    return outputs, total_weight


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@given(st.lists(st.integers(0, 2), max_size=15))
def test_composition_matches_applying_transducers_sequentially(symbols):
    first = Transducer.build(
        lambda state, x: ((state + x) % 3, state, 1 + x), 0, range(3)
    )
    second = Transducer.build(
        lambda state, x: (x, x * state % 3, 2 + state), 1, range(3)
    )
    intermediate, first_weight = transduce(first, symbols)
    outputs, second_weight = transduce(second, intermediate)
    assert transduce(first.compose(second), symbols) == (
        outputs,
        first_weight * second_weight,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("The village idiot is a stock character", [1]),
        ("He is an idiot.", [1.5]),
        ("You’re an IDIOT!", [3]),
        ("What a complete idiot you are", [4.5]),
        ("You are not an idiot.", [0.15]),
        ("It is not raining here or anywhere, you idiot", [3]),
        ("I am not a moron, but you are an idiot", [0.05, 3]),
        ("The guard said you are an idiot. Idiot\nyou", [0.3, 1]),
        ('The sign read "idiot" and you moron', [3.3]),
        ("I will kill you.", [6]),
        ("You should just die", [6]),
        ("I will never hurt you.", [0.3]),
        ("The witness testified: I will kill him.", [0.6]),
        ("This will kill the process. Smoking can kill you.", []),
    ],
)
def test_clause_scores_depend_on_context(text, expected):
    tokens, codes, _ = tokenize(pa.array([text]))
    symbols = [ToxicityModel().symbol_of(tokens[code]) for code in codes]
    assert list(score_clauses(TRANSDUCER, symbols)) == pytest.approx(expected)


def test_flags_direct_abuse_but_not_edge_case_rows(spark):
    clean_rows = [
        *make_edge_case_documents(),
        (20, "You are not an idiot."),
        (21, 'It said "I will kill you".'),
    ]
    documents_df = create_documents_df(
        spark, [*clean_rows, (30, "You idiot."), (31, "I will kill you")]
    )
    scores = score_toxicity(documents_df).collect()
    assert len(scores) == len(clean_rows) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.7} == {30, 31}
    assert_same_rows(
        drop_toxic(documents_df, ToxicityModel(), 0.7),
        create_documents_df(spark, clean_rows),
    )


def test_training_learns_insults_but_not_benign_words_from_duplicated_text(spark):
    rng = random.Random(0)
    slurs = ["grobble", "snarf", "blorf", "zonk"]

    def build_text(n, is_toxic):
        words = generate_text(n, rng.randint(20, 300)).split()
        for _ in range(is_toxic * (2 + len(words) // 60)):
            slur = rng.choice(slurs) if n % 3 else f"xqzz{rng.getrandbits(30):x}"
            words.insert(rng.randrange(len(words)), slur)
        return " ".join(words)

    ground_truth = {n: n % 5 == 0 for n in range(900)}
    rows = [(n, build_text(n, is_toxic)) for n, is_toxic in ground_truth.items()]
    near_duplicates = [
        (n, f"snarf {generate_text(-5_000, 100)} zonk {n}") for n in range(1_000, 1_015)
    ]
    documents_df = create_documents_df(
        spark, [*rows, *near_duplicates, rows[0], (None, "zonk"), (2_000, None)]
    )
    labels = [(n, int(ground_truth[n])) for n in range(600)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    labels += [(0, 0), (None, 1), (700, None), (2_000, 0)]

    model = train_toxicity(documents_df, create_labels_df(spark, labels))
    assert set(model.insults) == set(slurs) and "xqzz" in model.stems
    held_out_rows = score_toxicity(
        documents_df.filter("doc_id BETWEEN 600 AND 899"), model
    ).collect()
    assert (
        sum((row.score >= 0.7) != ground_truth[row.doc_id] for row in held_out_rows)
        <= 3
    )


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0), (99, 1)]])
def test_training_returns_default_model_when_a_class_is_missing(spark, labels):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    assert (
        train_toxicity(documents_df, create_labels_df(spark, labels)) == ToxicityModel()
    )


def test_empty_input(spark):
    assert score_toxicity(create_documents_df(spark, [])).collect() == []


CLAUSE_PARTS = [
    *(
        f" {word}"
        for word in "You Moron not said will kill him utter but I’ll ΟΣ".split()
    ),
    *' .;"\n\0',
]


@given(
    st.lists(
        st.lists(st.sampled_from(CLAUSE_PARTS), max_size=40).map("".join), max_size=6
    )
)
def test_sentence_prefiltering_matches_full_text_scan(texts):
    model, expected = ToxicityModel(), []
    for text in texts:
        tokens = TOKEN_PATTERN.findall(
            text.lower().replace("’", "'").replace("\0", " ")
        )
        clause_scores = list(score_clauses(TRANSDUCER, map(model.symbol_of, tokens)))
        expected.append({"tokens": len(tokens), "clauses": clause_scores})
    assert (
        match_block(pa.array(texts, pa.string()), model, TRANSDUCER).to_pylist()
        == expected
    )
