"""Language identification: probabilities that sum to one, held-out texts, odd rows."""

import numpy as np
import pytest

from pitwall.llm import language_id
from rows import ODD, documents, prose

# Made-up sentences in three languages.
SPOKEN = {
    "de": "der hund und die katze schlafen nicht unter dem alten tisch in der kleinen küche",
    "en": "the dog and the cat are not sleeping under the old table in the little kitchen",
    "es": "el perro y el gato no duermen debajo de la mesa vieja en la pequeña cocina",
}


@pytest.fixture(scope="module")
def models(spark):
    rows = [(" ".join(t.split()[i:] + t.split()[:i]), lang) for lang, t in SPOKEN.items() for i in range(9)]
    return language_id.train(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))


def test_unseen_sentences(spark, models):
    texts = ["the little dog", "die kleine katze", "la cocina vieja"]
    found = language_id.identify(documents(spark, texts), models).orderBy("doc.doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "es"]
    assert all(0 <= r.score <= 1 for r in found)


def test_letters_after_a_context_sum_to_one(models):
    """After any context, the probabilities of all letters and of one unseen letter add up."""
    letters = sorted({c for t in SPOKEN.values() for c in t})
    context = ord("t") << 32 | ord("h") << 16
    column = models.languages.index("en")
    english = sorted({*SPOKEN["en"]})
    p = np.exp(models.log_p(np.array([context | ord(c) for c in english]))[:, column])
    unseen = np.exp(models.log_p(np.array([context | ord("ñ")]))[0, column])
    assert "ñ" in letters and "ñ" not in english
    assert p.sum() + unseen == pytest.approx(1, abs=1e-6)


def test_odd_rows(spark, models):
    found = language_id.identify(documents(spark, [*ODD, "123 !?"], score="clash"), models)
    rows = found.orderBy("doc.doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False, False, False, True]
    assert rows[5].lang_pred == rows[6].lang_pred and rows[0].doc.score == "clash"
    assert not rows[4].accepted


def test_long_texts_are_read_to_the_end(spark, models):
    text = SPOKEN["en"] + " " + (SPOKEN["de"] + " ") * 30_000
    assert language_id.identify(documents(spark, [text]), models).first().lang_pred == "de"


def test_without_labels_everything_is_unknown(spark):
    docs = documents(spark, [prose(1, 20)])
    none = language_id.train(docs.selectExpr("text", "cast(null as string) lang"))
    assert language_id.identify(docs, none).first().lang_pred == "und"


def test_every_trigram_keeps_its_own_probability(spark):
    """Chinese text leaves the trigrams of other texts unseen, whatever their remainders."""
    letters = np.arange(0x4E00, 0x9FA5)
    packed = letters[:300, None] << 32 | 0x4E00 << 16 | letters[None, :]
    latin = np.int64(ord("t")) << 32 | ord("h") << 16 | ord("e")
    same = packed[packed % 1048573 == latin % 1048573]
    # made-up text without meaning
    text = " ".join("".join(chr(int(g) >> s & 0xFFFF) for s in (32, 16, 0)) for g in same)
    models = language_id.train(spark.createDataFrame([(text, "zh")], "text string, lang string"))
    the, unseen = models.log_p(np.array([latin, latin + 1]))[:, 0]
    assert same.size and the == unseen


def test_letters_above_16_bits_are_letters_of_their_own():
    (wide, _, _), = language_id.grams(["\U00020061"])
    (narrow, _, _), = language_id.grams(["a"])
    assert not {*wide.tolist()} & {*narrow.tolist()}


def test_models_too_large_to_share_give_the_same(spark):
    """Few or no trigrams in memory, the others joined."""
    rows = [(" ".join(t.split()[i:] + t.split()[:i]), lang) for lang, t in SPOKEN.items() for i in range(9)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    docs = documents(spark, [*ODD, "the little dog", "die kleine katze", "la cocina vieja", "привет"])
    whole = language_id.train(labelled)
    expected = language_id.identify(docs, whole).orderBy("doc.doc_id").toPandas()
    for entries in (1, 300):
        models = language_id.train(labelled, shared_entries=entries)
        assert models.stored is not None and models.limits == pytest.approx(whole.limits)
        found = language_id.identify(docs, models).orderBy("doc.doc_id").toPandas()
        for column in ("lang_pred", "accepted"):
            assert found[column].tolist() == expected[column].tolist()
        for column in ("score", "cross_entropy"):
            assert found[column].to_numpy() == pytest.approx(expected[column].to_numpy(), nan_ok=True)
