"""Toxicity scores from weak supervision.

Many weak voters (lexicons and patterns) look at a text; each fires or stays silent.
Some lexicons are given; others are learned from human labels, as words and beginnings
of words that toxic texts share, so that they speak every language that has labels.
A generative model of the votes estimates how often every voter fires on toxic and on
other texts, and how far voters repeat each other, without trusting any of them.  Human
labels are one more voter with errors of its own.  The model's posterior labels then
train a linear classifier on learned marks and votes, which scores every text, also those
on which it has to weigh a single word.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import stored

#: Insulting words by theme and language.
LEXICONS = {
    "intellect": "idiot idiots idiotic moron morons moronic imbecile stupid stupidity dumb dumbass dimwit dunce brainless retard fool fools",
    "worth": "worthless useless loser losers failure nobody pathetic pitiful trash garbage rubbish waste",
    "disgust": "disgusting disgrace scum filth filthy vermin vile gross sickening repulsive",
    "ridicule": "clown clowns joke freak weirdo creep crybaby coward ugly",
    "abuse": "bastard bitch asshole jerk douchebag prick shit bullshit crap fuck fucking fucker damn whore slut",
    "threat": "kill murder strangle hang rape hurt destroy",
    "german": "idioten dumm dummkopf blöd blödmann trottel depp arschloch scheisse scheiße abschaum widerlich erbärmlich versager wertlos hurensohn",
    "french": "idiote stupide imbécile crétin connard connasse salaud salope merde débile minable dégoûtant pourriture ordure",
    "spanish": "idiota estúpido estúpida imbécil tonto gilipollas cabrón pendejo mierda puta basura asqueroso inútil patético escoria",
}
_THEMES = {name: frozenset(words.split()) for name, words in LEXICONS.items()}
_INSULTS = frozenset().union(*(words for name, words in _THEMES.items() if name != "threat"))
_LISTED = _INSULTS | _THEMES["threat"]
_SECOND_PERSON = frozenset("you your youre ur du dich dein deine tu toi ton vous tú eres usted".split())
_WORD = re.compile(r"[^\W\d_]+")

#: Names of the voters, in the order of their votes.
VOTERS = (*_THEMES, "two_insults", "three_kinds", "dense_insults", "insult_to_someone", "shouted_insult", "learned_word", "learned_beginning", "much_learned")

_BEGINNINGS = (4, 6)  # letters of a word's beginning
_REPEATS = (1, 2, 3, 5)  # different words with it


def marks(words: set[str], gate: set[str] | None = None) -> set[str]:
    """What can be learned of a text: its words, and ``<beginning>*<n>`` if ``n`` of its words begin so.

    With ``gate``, only beginnings whose first letters are in it are looked at.
    """
    first = _BEGINNINGS[0]
    begun = [w for w in words if len(w) > first and (gate is None or w[:first] in gate)]
    counts = Counter(w[:n] for n in _BEGINNINGS for w in begun if len(w) > n)
    return words | {f"{b}*{n}" for b, k in counts.items() for n in _REPEATS if n <= k}


def learned_votes(found: set[str]) -> list[bool]:
    """Votes of the learned lexicons, given the marks in them that a text has."""
    return [any("*" not in m for m in found), any("*" in m for m in found), len(found) >= 3]


def votes_and_words(text: str | None) -> tuple[list[bool], set[str]]:
    """What each voter with a given lexicon says of ``text``, and the distinct words in lower case."""
    words = _WORD.findall((text or "").lower())
    distinct = set(words)
    listed = distinct & _LISTED
    if not listed:
        return [False] * (len(_THEMES) + 5), distinct
    insults = listed & _INSULTS
    places = [i for i, w in enumerate(words) if w in insults]
    return [
        *(not listed.isdisjoint(theme) for theme in _THEMES.values()),
        len(places) >= 2,
        len(insults) >= 3,
        len(places) * 200 >= len(words) and bool(places),
        any(not _SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 3]) for i in places),
        any(w.upper() in text for w in insults if len(w) > 2),
    ], distinct


class LabelModel(NamedTuple):
    """How voters behave: chances to fire on toxic texts and on others, and the weight of each vote."""

    prior: float
    on_toxic: np.ndarray
    on_other: np.ndarray
    weight: np.ndarray  # 1 for a voter that no other repeats
    correlation: np.ndarray  # between voters, given the class


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 60) -> tuple[LabelModel, np.ndarray]:
    """Expectation maximisation over ``votes`` (rows by voters) and ``labels`` (1, 0, or -1 for none).

    Returns the model and the posterior chance of every row to be toxic.  Votes that
    correlate within a class count for less, in proportion to what they repeat.  Where no
    voter fires, a label stands alone: many silent lexicons don't outvote it.
    """
    v = votes.astype(float)
    n, m = v.shape
    seen = labels >= 0
    fires = v.any(axis=1)
    p = np.select([labels == 1, labels == 0, fires], [0.9, 0.05, 0.8], 0.02)
    weight, correlation = np.ones(m), np.eye(m)

    def rates(p, x, rows=slice(None)):  # one imagined row of each outcome keeps rates off 0 and 1
        a, b = p[rows], 1 - p[rows]
        return (a @ x + 1) / (a.sum() + 2), (b @ x + 1) / (b.sum() + 2)

    for _ in range(rounds):
        prior = (p.sum() + 1) / (n + 2)
        on_toxic, on_other = rates(p, v)
        human = rates(p, labels[seen].astype(float), seen)
        spread = [(v - on_toxic) * np.sqrt(p)[:, None], (v - on_other) * np.sqrt(1 - p)[:, None]]
        covariance = sum(s.T @ s for s in spread) / n + 1e-6 * np.eye(m)
        scale = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(scale, scale)
        weight = 1 / np.abs(correlation).sum(axis=1)
        odds = np.log(prior / (1 - prior)) + v @ (weight * np.log(on_toxic / on_other)) + (1 - v) @ (weight * np.log((1 - on_toxic) / (1 - on_other)))
        odds = np.where(fires | ~seen, odds, np.log(prior / (1 - prior)))
        said = np.where(labels == 1, np.log(human[0] / human[1]), np.log((1 - human[0]) / (1 - human[1])))
        p = 1 / (1 + np.exp(-np.clip(odds + np.where(seen, said, 0), -30, 30)))
    return LabelModel(float(prior), on_toxic, on_other, weight, correlation), p


class Classifier(NamedTuple):
    """A linear classifier: the log-odds are the bias plus the weights of learned marks and votes present."""

    bias: float
    marks: dict[str, float]
    votes: np.ndarray

    def gate(self) -> set[str]:
        return {m[: _BEGINNINGS[0]] for m in self.marks if "*" in m}

    def score(self, text: str | None, gate: set[str] | None = None) -> float:
        votes, words = votes_and_words(text)
        found = marks(words, self.gate() if gate is None else gate) & self.marks.keys()
        odds = self.bias + sum(self.marks[m] for m in sorted(found)) + float(self.votes @ np.array(votes + learned_votes(found), float))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit_classifier(votes: np.ndarray, found: list[list[str]], chosen: list[str], posterior: np.ndarray, ridge: float = 1.0) -> Classifier:
    """Logistic regression on ``posterior`` labels, by Newton's method, over the ``chosen`` marks and the votes."""
    place = {m: i + 1 for i, m in enumerate(chosen)}
    x = np.zeros((len(votes), 1 + len(chosen) + votes.shape[1]))
    x[:, 0] = 1
    x[:, 1 + len(chosen) :] = votes
    for i, own in enumerate(found):
        x[i, [place[m] for m in own]] = 1
    w, pull = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    pull[0] = 0.01
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - posterior) + pull * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(pull), slope)
        w -= step * min(1, 2 / np.abs(step).max())  # short steps cannot overshoot
    return Classifier(float(w[0]), dict(zip(chosen, w[1 : 1 + len(chosen)].tolist())), w[1 + len(chosen) :])


def learn_marks(rows: DataFrame, least_rows: int, most_marks: int) -> list[set[str]]:
    """Marks that toxic texts share, learned from each half of the rows (``half``, ``toxic``, ``marks``) and from all.

    A mark comes in if ``least_rows`` toxic texts have it and less than a third as many others,
    counted in texts; of these the ``most_marks`` that tell most are used.
    """
    one = lambda half, toxic: F.count_if((F.col("half") == half) & (F.col("toxic") == toxic)).alias(f"n{half}{toxic}")
    counts = rows.where("toxic is not null").select("half", "toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(*[one(h, t) for h in (0, 1) for t in (0, 1)])
    out = []
    for toxic, other in (("n01", "n00"), ("n11", "n10"), ("n01 + n11", "n00 + n10")):
        least = least_rows if "+" in toxic else max(2, least_rows // 2)
        best = counts.where(f"{toxic} >= {least} and {toxic} > 3 * ({other})").orderBy(F.expr(f"{toxic} - 3 * ({other})").desc(), "mark").limit(most_marks)
        out.append({r.mark for r in best.select("mark").collect()})
    return out


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", most_rows: int = 8000, least_rows: int = 4, most_marks: int = 600) -> Classifier:
    """Fit learned lexicons, label model and classifier on at most ``most_rows`` labelled texts.

    ``labels`` has ``id_column`` and ``toxic`` (0, 1 or null).  The rows are drawn by hash,
    so reruns agree; of labels that repeat an identifier, toxic counts.  The label model
    sees for each text only what the other half of the texts has taught, so learned
    lexicons don't look better than they are.  Without any row the classifier only knows its bias.
    """
    known = labels.filter(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = known.orderBy(F.xxhash64(id_column), id_column).limit(most_rows)
    kind = docs.schema[id_column].dataType.simpleString()

    def looked_at(batches):
        for batch in batches:
            found = [votes_and_words(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array([v for v, _ in found], pa.list_(pa.bool_())), pa.array([sorted(marks(w)) for _, w in found], pa.list_(pa.string()))],
                names=["id", "toxic", "votes", "marks"],
            )

    texts = docs.select(F.col(id_column), "text").join(F.broadcast(drawn), id_column).select(F.col(id_column).alias("id"), "text", "toxic")
    seen = texts.mapInArrow(looked_at, f"id {kind}, toxic int, votes array<boolean>, marks array<string>")
    rows = stored(seen.withColumn("half", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).cast("int")), "labelled")
    halves = learn_marks(rows, least_rows, most_marks)
    every = sorted(set().union(*halves))
    held = rows.select("id", "toxic", "votes", "half", F.array_intersect("marks", F.array(*map(F.lit, every)).cast("array<string>")).alias("marks")).toArrow().sort_by("id").to_pylist()
    if not held:
        return Classifier(-4.0, {}, np.zeros(len(VOTERS)))
    votes = np.array([r["votes"] + learned_votes(set(r["marks"]) & halves[1 - r["half"]]) for r in held], bool)
    _, posterior = fit_label_model(votes, np.array([-1 if r["toxic"] is None else r["toxic"] for r in held]))
    return fit_classifier(votes, [[m for m in r["marks"] if m in halves[2]] for r in held], sorted(halves[2]), posterior)


def score(docs: DataFrame, classifier: Classifier, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``score`` (0 to 1, higher: more likely toxic) of every row.

    Only the whole text counts; null and empty texts get the score of a text without words.
    One row for each input row; repeated rows get equal scores.
    """

    gate = classifier.gate()

    def stream(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([classifier.score(t.as_py(), gate) for t in batch.column(1)], pa.float64())], names=[id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(stream, f"`{id_column}` {kind}, score double")
