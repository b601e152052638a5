"""Quality rules, toxicity and quotations on small made-up rows."""

import os
import re

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.llm import quality_rules, quotations, toxicity


def statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics(odd_docs, odd_texts):
    short = odd_docs.where("text is null or length(text) < 10000")
    rows = quality_rules.text_statistics(short.select("doc_id", "text")).select("text", "statistics.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(r.text or "")


def test_rules_without_labels_keep_what_the_base_rules_keep(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    verdicts = quality_rules.judge(odd_docs, labels).collect()
    assert len(verdicts) == odd_docs.count() and all(r.kept != r.base_failed for r in verdicts)
    assert {r.score for r in toxicity.score_toxicity(odd_docs, labels).collect()} == {0.0}


def test_learned_judgements_hold_on_the_given_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    verdicts = quality_rules.quality_verdicts(spark, folder).join(labels, "doc_id").where("not base_failed")
    good, bad = (verdicts.where(F.col("quality") == q).agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.99 and bad < 0.3
    scores = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out")
    toxic, clean = (scores.where(F.col("toxic") == t).agg(F.avg("predicted")).first()[0] for t in (1, 0))
    assert toxic > 0.85 and clean < 0.02


def test_grammar_weighs_context():
    matcher = toxicity.Matcher({"idiot": 2.0, "mor*": 1.0})
    weight = lambda text: sum(i for i, _ in matcher.clauses(text))
    assert weight("you idiot") > weight("an idiot") == 2.0 > weight("not an idiot")
    assert weight("he said an idiot") < 2.0 and weight("a moron") == 1.0 and weight("a clean text") == 0


def test_quotations(spark):
    # invented messages
    rows = [
        (1, 0, "a", "first question\nwith detail"), (1, 1, "b", "> first  Question\nan answer"), (1, 2, "c", "unrelated"),
        (1, 3, "a", "> > first question\n> an answer\nthanks"), (1, 4, "d", None), (None, 5, "e", "> an answer"), (2, 0, "a", "> an answer"),
    ]
    found = quotations.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.turn): (r.thread, r.level, r.reply_to, r.text) for r in found.collect()}
    assert got == {
        (1, 0): (0, 0, None, "first question\nwith detail"), (1, 1): (0, 1, 0, "an answer"), (1, 2): (2, 0, None, "unrelated"),
        (1, 3): (0, 2, 1, "thanks"), (1, 4): (4, 0, None, ""), (None, 5): (5, 0, None, ""), (2, 0): (0, 0, None, ""),
    }


def test_deeper_quotations_link_where_outer_ones_are_unknown(spark):
    # invented messages
    rows = [
        (1, 0, "first question"), (1, 1, "> first question\nan answer"), (1, 2, "> > first question\nthanks"),
        (1, 3, "> never written\n> > an answer\n> > > first question\nso it is"), (1, 4, "> an answer\n> > first question\nyes"),
    ]
    links = quotations.reply_links(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {r.turn: r.reply_to for r in links} == {1: 0, 2: 0, 3: 1, 4: 1}
