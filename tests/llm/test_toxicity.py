import base64
import math
import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_output
from tests.support import make_df
from zonelevy.llm import deobfuscation
from zonelevy.llm.deobfuscation import (
    channel_arcs,
    restore_texts,
    make_text_restorer,
    viterbi,
)
from zonelevy.llm.ragged import Ragged
from zonelevy.llm.toxicity import score_toxicity, train_toxicity_model

# The insults and their obfuscated variants in this file are synthetic test data.
CLEAN_WORDS = "you are a the good letter book will see this is not so very nice weather today hello small class".split()
INSULTS = ["idiot", "loser", "stupid"]


def make_sentence(seed: int, insult: str = "") -> str:
    words = random.Random(seed).choices(CLEAN_WORDS, k=25)
    return " ".join([*words[:9], "this", insult, "book", *words[9:]])


def rare_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.sample(ascii_lowercase, 9)) for _ in range(n_words)]


def train_model(spark, clean: list[str], toxic: list[str]):
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    docs_df = documents(spark, list(enumerate(clean + toxic)))
    return train_toxicity_model(
        docs_df, make_df(spark, "doc_id long, toxic int", labels)
    )


def collect_toxicity_scores(spark, model, texts: list[str]) -> list[dict]:
    results = collect_output(
        score_toxicity(documents(spark, list(enumerate(texts))), model), "toxicity"
    )
    return [toxicity for _, _, toxicity in sorted(results)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_sentence(seed, INSULTS[seed % 3] * (seed % 4 == 0)), "en")
        for seed in range(600)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(600)] + [
        (None, 1),
        (9001, 0),
        (9002, None),
        (0, 1),
        (-9, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS[:3]),
        make_df(spark, "doc_id long, toxic int", labels),
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    expected = {
        "1d10t": "idiot",
        "You  $tup1d\nL0SER!!!": "you stupid loser",
        "this i d i o t will": "this idiot will",
        "y o u l o s e r": "you loser",
        "s.t.u.p.i.d, id-iot": "stupid idiot",
        "stuuuuuuuuuupiiid loooser": "stupid loser",
        "l 0 0 0 s 3 r": "loser",
        "id*ot": "idiot",
        "id**t, st**id l***r and s****d": "idiot stupid loser and stupid",
        "**good** ***** book": "good ***** book",
        "stu" + "u" * 5000 + "pid" + "!" * 5000: "stupid",
        "Hello, good small class! 2024": "hello good small class 2024",
        "goooood|book": "good book",
        None: "",
    }
    results = collect_output(
        restore_texts(documents(spark, list(enumerate(expected))), model.characters),
        "restored",
    )
    assert {text: restored for _, text, restored in results} == expected


def test_viterbi_finds_minimum_cost_path(model):
    def score_path(path) -> tuple[float, str]:
        words = "".join(chr(symbol) for symbol, _ in path if symbol).split()
        contexts = [
            word[max(i - 4, 0) : i] for word in words for i in range(len(word) + 1)
        ]
        states = np.array(
            [int.from_bytes(context.encode("utf-16-be")) for context in contexts],
            np.uint64,
        )
        text = "".join(f"{word} " for word in words)
        language_model_cost = model.characters.costs(
            states, np.array(list(map(ord, text)), np.uint64)
        ).sum()
        return language_model_cost + sum(cost for _, cost in path), text

    rng = random.Random(5)
    samples = ["".join(rng.sample("1d0t$e!.l s", rng.randint(1, 6))) for _ in range(60)]
    decoded = (
        viterbi(Ragged.of_characters(pa.array(samples)), model.characters)
        .to_strings()
        .to_pylist()
    )
    for sample, text in zip(samples, decoded):
        candidates = [
            score_path(path)
            for path in product(*(channel_arcs(char, 1, False) for char in sample))
        ]
        assert min(
            cost for cost, candidate in candidates if candidate == text
        ) == pytest.approx(min(candidates)[0], abs=1e-3)


def test_pruned_search_matches_unpruned_search_for_masked_words(model, monkeypatch):
    words = [word for word in CLEAN_WORDS + INSULTS + rare_words(4, 5) if len(word) > 4]
    masked = [
        word[:i] + "***" + word[i + 3 :]
        for word in words
        for i in range(1, len(word) - 3)
    ]
    tokens = Ragged.of_characters(pa.array([*masked, "s****d", "w****er"]))
    pruned_result = viterbi(tokens, model.characters).to_strings()
    monkeypatch.setattr(deobfuscation, "PATHS_PER_STAR", 10**9)
    assert pruned_result == viterbi(tokens, model.characters).to_strings()


def test_plain_and_obfuscated_insults_are_classified_as_toxic(spark, model):
    insults = [
        "idiot",
        "1D10T",
        "l o s e r",
        "stuuupiddd",
        "l.o.$.e.r",
        "id**t",
        "st**id",
    ]
    rows = [
        (doc_id, make_sentence(1000 + doc_id, insult), "en")
        for doc_id, insult in enumerate(insults + [""] * 20)
    ]
    results = collect_output(
        score_toxicity(documents(spark, rows + EDGE_CASE_ROWS), model), "toxicity"
    )
    assert len(results) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= toxicity["score"] <= 1 for _, _, toxicity in results
    )
    assert {
        doc_id for doc_id, _, toxicity in results if toxicity["score"] >= 0.5
    } == set(range(len(insults)))


def test_model_matches_reference_feature_counts_and_newton_solver(spark, model):
    def count_features(words) -> Counter:
        return Counter(
            f
            for w in words
            for f in [f"{w} ", *(w[:n] for n in range(4, min(len(w), 8) + 1))]
        )

    examples = {
        make_sentence(seed, INSULTS[seed % 3] * (seed % 4 == 0)): seed % 4 == 0
        for seed in range(600)
    } | {"": False}
    clean, toxic = (
        count_features(
            w for t in examples if examples[t] == label for w in set(t.split())
        )
        for label in (0, 1)
    )
    toxic_prior = (toxic.total() + 1) / (toxic.total() + clean.total() + 2)

    def is_cue(feature: str) -> bool:
        counts = {toxic_prior: toxic[feature], 1 - toxic_prior: clean[feature] + 0.5}
        log_likelihood_ratio = sum(
            n * math.log(n / sum(counts.values()) / prior)
            for prior, n in counts.items()
        )
        return (
            toxic[feature] / toxic_prior > 5 * clean[feature] / (1 - toxic_prior)
            and log_likelihood_ratio >= 8
        )

    def build_design_matrix(texts) -> np.ndarray:
        doc_stats = [
            (count_features(text.split()), len(text.split())) for text in texts
        ]
        return np.array(
            [
                [1, *(math.sqrt(100 * counts[cue] / (n + 50)) for cue in cues)]
                for counts, n in doc_stats
            ]
        )

    cues = list(filter(is_cue, toxic))
    # The last row is the clean pseudo-example with no cues that every fit includes.
    inputs = build_design_matrix([*examples, ""])
    labels = np.array([*examples.values(), False])
    sample_weights = np.where(labels, math.sqrt((451 + 1) / (150 + 1)), 1)
    ridge = np.diag([0] + [0.2] * len(cues))
    weights = np.zeros(len(cues) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (sample_weights * probs * (1 - probs)) @ inputs + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (probs - labels)) + ridge @ weights
        )

    texts = [
        make_sentence(700, insult + " book" * n)
        for insult in ["", *INSULTS, "stupid idiot"]
        for n in (0, 100, 300)
    ]
    expected = 1 / (1 + np.exp(-build_design_matrix(texts) @ weights))
    assert len(model.cues) == len(cues) and ((0.2 < expected) & (expected < 0.8)).any()
    assert [
        toxicity["score"] for toxicity in collect_toxicity_scores(spark, model, texts)
    ] == pytest.approx(expected, abs=0.01)


def test_symbol_only_word_is_scored_by_density_like_plain_word(spark):
    model = train_model(
        spark,
        [make_sentence(seed) for seed in range(300)],
        [make_sentence(seed, "ass") for seed in range(100)],
    )
    expected = {
        "@$$": "ass",
        "you are a @$$!": "you are a ass",
        "@ $ $": "ass",
        "455 $55 !!! #|+": "455 $55 !!! #|+",
    }
    assert make_text_restorer(model.characters)(
        pa.array(list(expected))
    ).to_pylist() == list(expected.values())

    (weight,) = model.weights
    texts = [
        make_sentence(seed, " ".join([word] * n))
        for seed, word in enumerate(["ass", "@$$"])
        for n in (0, 1, 5)
    ]
    for text, toxicity in zip(texts, collect_toxicity_scores(spark, model, texts)):
        density = math.sqrt(
            100
            * sum(word in ("ass", "@$$") for word in text.split())
            / (len(text.split()) + 50)
        )
        assert toxicity["score"] == pytest.approx(
            1 / (1 + math.exp(-model.bias - weight * density))
        )


def test_chunked_decoding_of_long_token_matches_unchunked_in_few_steps(
    model, monkeypatch
):
    token = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    head = Ragged.of_characters(pa.array([token[:2000], "", token[2000:2100]]))
    assert (
        viterbi(head, model.characters).to_strings()
        == viterbi(head, model.characters, stretch=10**6).to_strings()
    )

    calls = []
    original_costs = deobfuscation.CharacterModel.costs
    monkeypatch.setattr(
        deobfuscation.CharacterModel,
        "costs",
        lambda *args: calls.append(1) or original_costs(*args),
    )
    assert len(
        viterbi(Ragged.of_characters(pa.array([token])), model.characters).values
    ) > 0.8 * len(token)
    assert len(calls) < len(token) / 1000


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, "you idiot"), (2, None)], 2)
    empty_model = train_toxicity_model(
        docs_df, make_df(spark, "doc_id long, toxic int", [])
    )
    assert all(
        toxicity["score"] < 0.5
        for _, _, toxicity in collect_output(
            score_toxicity(docs_df, empty_model), "toxicity"
        )
    )


def test_all_significant_words_are_selected_as_cues(spark):
    insults = rare_words(1, 400)
    rng = random.Random(2)
    toxic = [
        make_sentence(1000 + seed, " ".join(rng.sample(insults, 20)))
        for seed in range(600)
    ]
    model = train_model(
        spark, [" ".join(rare_words(2000 + seed, 150)) for seed in range(600)], toxic
    )
    assert sum(
        toxicity["n_cues"] >= 5
        for toxicity in collect_toxicity_scores(spark, model, insults)
    ) == len(insults)


def test_toxic_near_duplicates_count_once_in_training(spark):
    benign_words = rare_words(3, 300)
    near_duplicates = [
        " ".join([*benign_words[:i], "idiot", *benign_words[i:]]) for i in range(300)
    ]
    distinct_toxic = [
        make_sentence(1000 + seed, INSULTS[seed % 3]) for seed in range(150)
    ]
    model = train_model(
        spark,
        [make_sentence(seed) for seed in range(450)],
        near_duplicates + distinct_toxic,
    )
    texts = [
        *(make_sentence(2000, insult) for insult in INSULTS),
        make_sentence(2000),
        make_sentence(2000, " ".join(benign_words)),
    ]
    results = collect_toxicity_scores(spark, model, texts)
    assert [toxicity["score"] >= 0.5 for toxicity in results] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert results[-1]["n_cues"] == 0


@pytest.mark.parametrize(
    "disguise",
    [lambda words: " ".join("".join(words)), ",".join],
    ids=["spaced", "joined"],
)
def test_restores_insult_at_any_position_in_long_sequence(model, disguise):
    # Synthetic word sequences, deliberately obfuscated.
    passages = [["you"] * n_before + ["stupid", "you"] for n_before in range(150)]
    restored = make_text_restorer(model.characters)(
        pa.array(map(disguise, passages))
    ).to_pylist()
    assert sum(text.split() == words for text, words in zip(restored, passages)) == len(
        passages
    )


def test_rejoins_word_fragments_of_any_length(model):
    # Synthetic insults, deliberately split into fragments.
    expected = {
        "id iot": "idiot",
        "you stu pid book": "you stupid book",
        "this i d io t will": "this idiot will",
        "s tupid lose r": "stupid loser",
        "1d 10t, $tuuu p1d 1o ser": "idiot stupid loser",
        "a good book is not so small 2024": "a good book is not so small 2024",
        "you id": "you id",
        "iot": "iot",
    }
    assert (
        dict(
            zip(
                expected,
                make_text_restorer(model.characters)(
                    pa.array(list(expected))
                ).to_pylist(),
            )
        )
        == expected
    )
