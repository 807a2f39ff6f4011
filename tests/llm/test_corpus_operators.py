"""Corpus operators against brute force and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import language, licenses, near_dedup, toxicity
from loglens.llm.chat import RoleModel, fit_role_model, format_transcripts, parse_turns
from loglens.llm.decontaminate import benchmark_overlap, drop_contaminated
from loglens.llm.host_rules import apply_host_rules, text_counts
from loglens.llm.language import fit_language_model, identify_language
from loglens.llm.licenses import scan_licenses
from loglens.llm.line_dedup import drop_repeated_lines, repeated_lines
from loglens.llm.mixture import mix_sources, source_targets
from loglens.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from loglens.llm.passages import remove_repeated_passages
from loglens.llm.toxicity import LexiconAutomaton, allowed_edits, fit_toxicity_model, score_toxicity

SCHEMA = "doc_id long, text string, source string, lang string, size string, score string, kept string"


def _docs(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "en", "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return _docs(spark, [None, "", " \n\t", "...", "é", "one", "same text here", "same text here", "long " * 30_000, "\n" * 500])


def _words(rng, count, choices=40):
    return [f"w{rng.randrange(choices)}" for _ in range(count)]


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "one"), (4, "one")], "item_id long, text string")
    labels = odd_docs.select("doc_id", F.lit(0).alias("toxic"))
    missing = spark.createDataFrame([(None,) * 7] * 2, SCHEMA)
    turns = F.lit(None).cast("array<struct<role:string,opens:boolean>>")
    for docs in (odd_docs, odd_docs.limit(0), missing):
        n = docs.count()
        assert format_transcripts(docs, fit_role_model(docs.withColumn("line_turns", turns))).count() == n
        assert near_duplicate_groups(docs).count() == n
        assert benchmark_overlap(docs, items).count() == n
        assert apply_host_rules(docs).count() == n
        assert mix_sources(docs).count() == n
        assert remove_repeated_passages(docs).count() == n
        assert identify_language(docs, fit_language_model(docs)).count() == n
        assert score_toxicity(docs, fit_toxicity_model(docs, labels)).where("score = 0").count() == n
        assert scan_licenses(docs).where("size(licenses) = 0").count() == n
        assert drop_repeated_lines(docs).columns == docs.columns
        assert drop_contaminated(docs, items).columns == docs.columns


def _near_duplicate_components(texts):
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return component


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [_words(rng, 60, 500) for _ in range(12)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = "changed"
        texts.append(" ".join(words))
    got = {row["doc_id"]: row["component_id"] for row in near_duplicate_groups(_docs(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _near_duplicate_components(texts)


def test_large_groups_of_changed_copies_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SIZE", 4000)  # several blocks per bucket
    monkeypatch.setattr(near_dedup, "PAIRS_PER_PART", 10)  # and several parts per leader
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(160):
        words = list(base)
        for _ in range(rng.choice([1, 2, 3, 4])):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        texts.append(" ".join(words))
    expected = _near_duplicate_components(texts)
    assert len(set(expected)) > 1
    got = {row["doc_id"]: row["component_id"] for row in near_duplicate_groups(_docs(spark, texts)).collect()}
    assert got == dict(enumerate(expected))


def test_benchmark_words_match_brute_force(spark):
    rng = random.Random(2)
    items = [" ".join(_words(rng, n, 6)) for n in (3, 9, 10, 14, 25)]
    texts = [" ".join(_words(rng, 20, 6) + rng.choice(items).upper().split()[:rng.randrange(26)] + _words(rng, 5, 6)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in benchmark_overlap(_docs(spark, texts), table).collect():
        words, hit, found = texts[row["doc_id"]].lower().split(), set(), set()
        for number, item in enumerate(map(str.split, items)):
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(number))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(found))


def test_repeated_lines(spark):
    line = "one two three four five six seven eight"
    texts = [f"{line}\n\nshort line", f"{line.upper()}\nshort  line", line.replace("four", "4"), line + " nine",
             line.replace("two ", ""), "short lime\nnew", line.replace("one", "1").replace("eight", "8")]
    found = {tuple(row) for row in repeated_lines(_docs(spark, texts)).collect()}
    assert found == {(1, 0), (1, 1), (2, 0), (3, 0)}
    kept = {row["doc_id"]: row["text"] for row in drop_repeated_lines(_docs(spark, texts)).collect()}
    assert kept == {0: texts[0], 4: texts[4], 5: texts[5], 6: texts[6]}


def _one_edit_apart(a, b):
    """Whether two word lists are equal or differ in one added, missing or different word."""
    short, long = sorted((a, b), key=len)
    return a == b or any(long[:i] + long[i + 1:] == (short if len(short) < len(long) else short[:i] + short[i + 1:]) for i in range(len(long)))


def test_repeated_lines_of_few_distinct_words_match_brute_force(spark):
    rng = random.Random(12)
    texts = ["| b | a | d | e |", "| b | a | c | 9 |", "| a | b | c | 8 |", "| a | b | c | 7 |"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(7, 12))) for _ in range(250)]
    texts += [" ".join(words) for n in (63, 64, 65, 130) for words in [[rng.choice("ab") for _ in range(n)]]
              for words in (words, words[:n - 2] + words[n - 1:], words[:1] + words[2:], words[:n // 2] + ["x"] + words[n // 2 + 1:])]
    lines = [text.split() for text in texts]
    expected = {i for i, line in enumerate(lines) if any(
        line == other or min(len(line), len(other)) >= 8 and _one_edit_apart(line, other) for other in lines[:i])}
    assert 3 in expected and 2 not in expected
    assert {row["doc_id"] for row in repeated_lines(_docs(spark, texts)).collect()} == expected


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abé") for _ in range(n)) for n in (99, 100, 101, 180, 400)]
    texts = ["".join(rng.choice([rng.choice(passages), "xy" * rng.randrange(90), str(rng.random())]) for _ in range(4)) for _ in range(60)]
    seen = set()
    got = {row["doc_id"]: row["kept"] for row in remove_repeated_passages(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        data, gone = text.encode(), set()
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            gone |= set(range(start, start + 100)) if string in seen else set()
            seen.add(string)
        assert bytes(got[i]) == bytes(b for k, b in enumerate(data) if k not in gone)


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    docs = _docs(spark, [" ".join(_words(rng, rng.randrange(30))) for _ in range(200)]
                 ).withColumn("source", F.when(F.col("doc_id") < 150, "a").when(F.col("doc_id") < 155, "c").otherwise("b"))
    mixed = mix_sources(docs).cache()
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                           F.sum("size").alias("size")).collect():
        assert abs(row["taken"] - row["target"]) <= 1 and row["target"] <= 3 * row["size"] + 1e-6
    assert mixed.where("taken > 3 * size").count() == 0
    assert mixed.exceptAll(mix_sources(docs)).count() == 0


def test_text_counts():
    assert text_counts("a b c\n\na b c\nx# a b c") == (10, 11, 1, 1, 9)
    assert text_counts(None) == (0, 0, 0, 0, 0)


def test_hosts_with_mostly_bad_documents_fail(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 or i >= 100 else "bad", "spam" if i < 100 else "fine") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {row["doc_id"] for row in apply_host_rules(docs).where("kept").collect()}
    assert kept == set(range(100, 300))


def test_languages_are_told_apart_on_unseen_text(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "ung", "keit"], "cc": ["ção", "nho", "qué"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i in range(150) for lang in [rng.choice(sorted(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs.where("doc_id >= 100"), fit_language_model(docs.where("doc_id < 100")))
    assert found.where("lang_pred <> lang OR rejected").count() == 0


def test_misspelled_terms_are_found():
    lexicon = LexiconAutomaton(["nasty", "horrible", "vile*"])
    assert [lexicon.find(word) for word in ("nasty", "nosty", "horible", "horriblle", "vilest", "horse")] == [
        ("nasty", False), None, ("horrible", True), ("horrible", True), ("vile*", False), None]


def test_toxic_texts_score_higher_and_quotes_count_less(spark):
    rng = random.Random(6)
    texts = [" ".join(_words(rng, 20, 300) + (["grumblefrog"] if i % 2 else [])) for i in range(200)]
    docs = _docs(spark, texts)
    model = fit_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    plain, misspelled, quoted, clean = (model.score(t) for t in (
        "you grumblefrog", "you grumblefrg", 'they said "grumblefrog" again', "you there"))
    assert plain > 0.9 and misspelled >= 0.5 and quoted < plain and clean == 0


def test_misspelled_short_terms_count_unless_clean_texts_have_the_word(spark):
    rng = random.Random(13)
    texts = [" ".join(_words(rng, 20, 300) + (["zorgu"] if i % 2 else ["zorga"] if i % 10 == 0 else [])) for i in range(200)]
    docs = _docs(spark, texts)
    model = fit_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert model.score("you zorrgu") >= 0.5 and model.score("you zorga") == 0


def test_changed_license_notices_are_found(spark):
    texts = ["x y. licensed under the apache license -- version 2.0! z", "Released under the good MIT License", "the license"]
    rows = scan_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    first = rows[0]["licenses"][0]
    assert first["license"] == "Apache-2.0" and first["coverage"] == 1.0
    assert texts[0][first["start"]:first["end"]] == "licensed under the apache license -- version 2.0"
    assert [row["licenses"][0]["license"] if row["licenses"] else None for row in rows[1:]] == ["MIT", None]


def test_license_notices_side_by_side_are_all_found(spark):
    notice = "Released under the MIT License"
    rows = scan_licenses(_docs(spark, [f"{notice}. {notice}. {notice}"])).collect()
    assert [(found["start"], found["end"]) for found in rows[0]["licenses"]] == [(0, 30), (32, 62), (64, 94)]


def test_roles_are_recovered_where_a_marker_is_missing(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        turns = [("user" if k % 2 == 0 else "assistant", " ".join(_words(rng, 6 if k % 2 == 0 else 60))) for k in range(6)]
        lines = [f"{role.title()}: {text}" if rng.random() < 0.8 else text for role, text in turns]
        known = [turn for role, _ in turns for turn in ((role, True), (role, False))]
        rows.append((i, "\n\n".join(lines), known, [role for role, _ in turns]))
    table = spark.createDataFrame(rows, "id long, text string, line_turns array<struct<role:string,opens:boolean>>, roles array<string>")
    model = fit_role_model(table.where("id < 30"))
    found = format_transcripts(table.where("id >= 30"), model)
    assert found.where("turns.role = roles").count() >= 29
    assert parse_turns("Human: hi\nAI: yes", model) == [{"role": "user", "text": "hi"}, {"role": "assistant", "text": "yes"}]
    assert parse_turns(None, model) == []


def test_viterbi_finds_the_best_of_all_state_paths():
    draw = np.random.default_rng(14)
    for _ in range(20):
        model = RoleModel(draw.random(6), draw.random((6, 6)), [draw.random((6, size)) for size in (4, 2, 8, 2)])
        rows = np.stack([draw.integers(0, size, 5) for size in (4, 2, 8, 2)], axis=1)
        def chance(path):
            steps = model.first[path[0]] + sum(model.following[a, b] for a, b in zip(path, path[1:]))
            return steps + sum(table[state, row[i]] for state, row in zip(path, rows) for i, table in enumerate(model.features))
        assert tuple(model.states(rows)) == max(itertools.product(range(6), repeat=5), key=chance)


def test_transcripts_keep_text_that_looks_like_a_marker(spark):
    rng = random.Random(15)
    rows = []
    for i in range(60):
        turns = [("User" if k % 2 == 0 else "Assistant", "\n".join(" ".join(_words(rng, 9)) for _ in range(rng.randrange(1, 2 + k % 2 * 5))))
                 for k in range(6)]
        known = [(role.lower(), n == 0) for role, text in turns for n in range(text.count("\n") + 2)]
        rows.append(("\n\n".join(f"{role}: {text}" for role, text in turns), known))
    model = fit_role_model(spark.createDataFrame(rows, "text string, line_turns array<struct<role:string,opens:boolean>>"))
    reply = "Let me see.\nContext:\nthe oven is hot\n\n\nAnswer: 42 minutes\nA\nQuestion: which one?\n  B"
    assert parse_turns(f"User: how long?\n\nAssistant: {reply}\n\n\nUser: thanks\n", model) == [
        {"role": "user", "text": "how long?"}, {"role": "assistant", "text": reply}, {"role": "user", "text": "thanks"}]


def test_rows_with_one_id_lose_no_text_of_their_own(spark):
    line, other = "this line is common", "only here and nowhere else"
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(0, line), (1, line), (1, other), (1, other), (None, "no id"), (None, "none here")], schema)
    assert sorted(row["text"] for row in drop_repeated_lines(docs).collect()) == sorted([line, other, "no id", "none here"])

    rng = random.Random(16)
    passage, longer = ("".join(rng.choice("abcdef") for _ in range(n)) for n in (300, 700))
    docs = spark.createDataFrame([(1, passage), (1, longer), (2, longer), (2, longer), (None, passage + "x"), (3, "short"), (3, "short")], schema)
    kept = sorted(bytes(row["kept"]).decode() for row in remove_repeated_passages(docs.repartition(3)).collect())
    assert kept == sorted(["", "", "", passage + "x", longer, "short", "short"])

    first, near, apart = (_words(rng, 40, 900) for _ in range(3))
    near = [*first[:-1], "changed"]
    rows = [(-4, first), (2, near), (2, apart), (2, apart), (None, near)]
    for kind in ("long", "string"):
        docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], schema).withColumn("doc_id", F.col("doc_id").cast(kind))
        assert sorted(row["text"] for row in drop_near_duplicates(docs).collect()) == sorted(map(" ".join, (first, apart, near)))

    items = spark.createDataFrame([(1, " ".join(_words(rng, 12)))], "item_id long, text string")
    leaked = items.first()["text"]
    docs = spark.createDataFrame([(1, leaked), (1, other), (None, leaked), (None, line)], schema)
    assert sorted(row["text"] for row in drop_contaminated(docs, items).collect()) == sorted([other, line])


def test_texts_are_not_shuffled_to_mix_or_decontaminate(spark):
    docs = _docs(spark, [" ".join(_words(random.Random(i), 20)) for i in range(50)])
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    for result in (mix_sources(docs), drop_contaminated(docs, items)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_targets_match_a_loop_that_shares_out_the_excess(spark):
    rng = random.Random(17)
    for _ in range(5):
        sizes = {name: rng.choice([0, 1, 5, 40, 1000, 20_000]) for name in [None, *"abcdefg"[:rng.randrange(1, 8)]]}
        names = sorted((name for name in sizes if name is not None)) + [None]
        weights = {name: 1 + i % 3 for i, name in enumerate(names)}
        targets, left, is_open = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
        while left > 1e-9 and is_open:
            share = left / sum(weights[name] for name in is_open)
            for name in is_open:
                targets[name] += share * weights[name]
            left = sum(max(0.0, targets[name] - 3 * sizes[name]) for name in is_open)
            is_open = {name for name in is_open if targets[name] < 3 * sizes[name]}
            targets = {name: min(target, 3.0 * sizes[name]) for name, target in targets.items()}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {row["source"]: row["target"] for row in source_targets(table).collect()} == pytest.approx(targets)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_matches_plain_edit_distance(monkeypatch):
    rng = random.Random(18)
    terms = sorted({"".join(rng.choices("abc", k=rng.randrange(4, 14))) for _ in range(40)})
    lexicon = LexiconAutomaton(terms)
    monkeypatch.setattr(toxicity, "MAX_TRANSITIONS", 500)  # forgets its states now and then
    for _ in range(1500):
        word = "".join(rng.choices("abcd", k=rng.randrange(3, 15))) if rng.random() < 0.3 else "".join(
            letter for letter in rng.choice(terms) for letter in rng.choice([letter] * 9 + ["", letter + "a", "d"]))
        near = [(_edits(term, word), term) for term in terms]
        near = [(edits, term) for edits, term in near if edits <= allowed_edits(term)]
        assert lexicon.find(word) == ((min(near)[1], min(near)[0] > 0) if near else None)


def test_alignment_matches_the_longest_common_subsequence():
    rng = random.Random(19)
    for _ in range(60):
        template = [str(rng.randrange(30)).encode() for _ in range(40)]
        words = [word for word in template for word in rng.choice([[word]] * 8 + [[], [b"new", word]])][:44]
        table = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
        for i, a in enumerate(template):
            for j, b in enumerate(words):
                table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
        matched, first, last = licenses._align(template, words, 0, 0, len(words))
        assert matched <= table[-1][-1] and matched >= table[-1][-1] - 1  # the band leaves out far detours only
        assert first < last < len(words)


def test_licenses_with_similar_wording_are_told_apart(spark):
    rows = scan_licenses(_docs(spark, [f"é {licenses.TEMPLATES[name]}." for name in sorted(licenses.TEMPLATES)])).orderBy("doc_id").collect()
    assert [[found["license"] for found in row["licenses"]] for row in rows] == [[name] for name in sorted(licenses.TEMPLATES)]


def test_rule_counts_match_plain_python():
    rng = random.Random(20)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", " ", "\n", "# ", "é", "\t", "a b a ", "\x0b", "\u00a0", "|"], k=rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert text_counts(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_languages_match_a_comparison_with_all_centroids(spark):
    rng = random.Random(21)
    texts = [" ".join("".join(rng.choices(part, k=6)) for _ in range(30)) for part in ("abcde", "fghij", "कखगघिी") for _ in range(15)]
    docs = _docs(spark, texts).withColumn("lang", F.element_at(F.array(*map(F.lit, "xyz")), (F.col("doc_id") / 15).cast("int") + 1))
    model = fit_language_model(docs)
    for row in identify_language(docs, model).collect():
        counts = language.ngram_counts(row["text"])
        values = [math.log1p(count) * weight for count, weight in zip(counts, model.weights)]
        cosines = [sum(a * b for a, b in zip(values, centre)) / math.hypot(*values) for centre in model.centroids]
        assert row["lang_pred"] == model.languages[cosines.index(max(cosines))] == "xyz"[row["doc_id"] // 15]


def test_slices_of_a_long_text_lose_no_ngram(monkeypatch):
    text = "héllo wörld,  ab\n\ncd कि " * 40
    whole = language.ngram_counts(text)
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", size)
        assert (language.ngram_counts(text) == whole).all()
    assert language.ngram_counts("12 \u0301") is None
