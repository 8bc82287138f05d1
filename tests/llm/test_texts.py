"""Personal data, languages, source mixing and the whole pipeline on small made-up documents."""

import random
import re

import pytest

from lotwise.llm import language, mixing, personal_data

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _plain(text):
    """The four rules as they are stated, by straightforward expressions."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def test_plain_identifiers_follow_the_rules_on_random_text():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1234567890@@..+ -()%é", k=rng.randint(0, 40)))
        assert personal_data.plain_spans(text) == _plain(text), text


def test_long_runs_take_linear_time():
    for text in ("7" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" * 100_000, "a@" * 100_000,
                 "a dot " * 50_000, "a at " * 50_000, "one " * 50_000, "one 1 " * 50_000, " " * 300_000 + "a at b", "x at " + "a." * 100_000, "[ " * 100_000):
        personal_data.redact(text)


@pytest.mark.parametrize("text, hidden", [  # invented addresses and numbers in disguise
    ("write to ana.b at post dot example dot com today", "ana.b at post dot example dot com"),
    ("jo [at] ex (dot) org", "jo [at] ex (dot) org"),
    ("mail ana.b at example.com today", "ana.b at example.com"), ("jo@ex dot org", "jo@ex dot org"), ("jo [at] ex.org", "jo [at] ex.org"),
    ("jo@ex(dot)org", "jo@ex(dot)org"), ("jo@ex.оrg", "jo@ex.оrg"), ("10.0.0.１", "10.0.0.１"), ("10.0.0.٣", "10.0.0.٣"),
    ("аnna@exаmple.com", "аnna@exаmple.com"),
    ("ring +44 seven 911 123 457 now", "+44 seven 911 123 457"), ("ring +44 7911 123 45 seven.", "+44 7911 123 45 seven"),
    ("ask ana at post dot ru today", "ana at post dot ru"), ("ask ana at post.ru today", "ana at post.ru"), ("ana@post dot museum", "ana@post dot museum"),
    ("look at jo dot ex at post dot shop", "jo dot ex at post dot shop"), ("host 10 dot 0 dot 0 dot 1", "10 dot 0 dot 0 dot 1"),
    ("ANA AT POST DOT RU", "ANA AT POST DOT RU"), ("İİ ana аt post dot ru", "ana аt post dot ru"),
    ("card ４４４４ 4444 4444 4448 one more", "４４４４ 4444 4444 4448"), ("look at main.py", None), ("someone two 5", None),
    ("card ４４４４ 4444 4444 4448.", "４４４４ 4444 4444 4448"),
    ("call +one two three four five six seven eight nine now", "+one two three four five six seven eight nine"),
    ("we met at home dot we left", None), ("one two three go", None), ("at the dot com era", None), ("plain words", None), ("", None)])
def test_disguised_identifiers_keep_source_positions(text, hidden):
    found = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[a:b] for _, a, b in found] == ([hidden] if hidden else [])


@pytest.mark.parametrize("text, whole", [  # invented; a part of each is an identifier in plain letters
    ("to ivаnov@example.com now", "ivаnov@example.com"), ("call +1 555 123 45 six seven now", "+1 555 123 45 six seven")])
def test_disguised_identifiers_around_plain_ones_are_redacted_whole(text, whole):
    plain = personal_data.plain_spans(text)
    (kind, start, end), = personal_data.disguised_spans(text, plain)
    assert len(plain) == 1 and text[start:end] == whole
    assert personal_data.redact(text) == text.replace(whole, f"[{kind}]")


def test_redacted_text_and_table(spark):
    assert personal_data.redact("to a@b.co or 10.0.0.1!") == "to [email] or [ip]!"
    rows = spark.createDataFrame([(1, "to a@b.co"), (None, None), (1, "to a@b.co")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_email, r.spans) for r in personal_data.find_personal_data(rows).collect()), key=str)
    assert got == [(1, 1, "email:3:9"), (1, 1, "email:3:9"), (None, 0, "")]


def _language_rows():
    rng = random.Random(8)
    words = {"en": "the of and that with this from have they would there which", "de": "der die und nicht ein ich sich auf werden über für",
             "fr": "le les des une dans est que pour pas vous être même", "es": "el los las una en está que por para como más niño"}
    return [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang, f"s{i % 4}" if i % 11 else None, 1)
            for i in range(400) for lang in [list(words)[i % 4]]]


def test_held_out_languages_are_recognised(spark):
    rows = _language_rows() + [(1000, None, "en", None, 0), (1001, "12 !?", None, None, 5), (None, "the and that", None, "s1", 12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in language.identify_languages(docs, language.fit_language_model(docs)).collect()}
    truth = {r[0]: r[2] for r in _language_rows()}
    held = [i for i in truth if got[i].held_out]
    assert len(held) > 40 and sum(got[i].lang_pred == truth[i] for i in held) / len(held) > 0.97
    assert (got[1000].lang_pred, got[1001].lang_pred, got[None].lang_pred, got[None].held_out) == ("und", "und", "en", False)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, 1)], SCHEMA)
    assert [r.lang_pred for r in language.identify_languages(docs, language.fit_language_model(docs)).collect()] == ["und"]
    assert language.identify_languages(docs.limit(0), language.fit_language_model(docs.limit(0))).count() == 0


def test_documents_stay_when_no_language_is_known(spark, tmp_path):
    import corpus_pipeline
    docs = spark.createDataFrame([(1, "some text", None, None, 1), (2, "12 !?", None, None, 1), (3, None, None, None, 1)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()] == [1]


def test_languages_are_learned_from_documents_that_share_an_id(spark):
    docs = spark.createDataFrame([(2, *r[1:]) for r in _language_rows()], SCHEMA)
    model = language.fit_language_model(docs, per_language=20)
    assert [model.predict(t)[0] for t in ("they have that with this", "und nicht ein ich sich")] == ["en", "de"]


def _targets(sizes):
    """Share by weight, cap, share what is above again, until nothing is above."""
    weights, total, capped = [i % 3 + 1 for i in range(len(sizes))], sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in capped)
        free = sum(w for i, w in enumerate(weights) if i not in capped) or 1
        targets = [3 * s if i in capped else weights[i] / free * rest for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if i not in capped and t > 3 * sizes[i]}
        if not over:
            return targets
        capped |= over


@pytest.mark.parametrize("block", [7, 1024])
def test_sources_reach_their_targets(spark, block):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 60), None, s, 0) for i, s in enumerate(rng.choices(["a", "b", "ü", None, "Z", "tiny"], [50, 5, 9, 9, 3, 1], k=600))]
    rows += rows[:30] + [(None, "x y", None, "a", 3), (9999, None, None, "a", 0), (9998, "", None, "empty", 0)]
    got = mixing.taken_words(spark.createDataFrame(rows, SCHEMA), block).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = dict(zip(order, _targets([sizes[s] for s in order])))
    assert len(got) == len(rows)
    for source in order:
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(want[source]) and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - want[source]) < 1
    assert all(r.taken <= 3 * r["size"] for r in got)


def test_every_stretch_of_the_schedule_is_near_the_targets(spark):
    targets = spark.createDataFrame([("a", 60_000.0), ("b", 30_000.0), (None, 10_000.0)], "source string, target double")
    slots = mixing.schedule(targets, 10).orderBy("slot").collect()
    assert len(slots) == 10_000
    for start in range(0, 9000, 500):
        part = [s.source for s in slots[start:start + 500]]
        assert abs(part.count("a") - 300) <= 5 and abs(part.count(None) - 50) <= 5
    turns = sorted(s.turn for s in slots if s.source == "b")
    assert turns == list(range(3000))


def test_pipeline_keeps_columns_and_leaves_out_what_it_should(spark, tmp_path):
    import corpus_pipeline
    rows = _language_rows() + [(2000 + i, "copy of one text with many more words in it than three", "en", "s1", 1) for i in range(20)]
    rows += [(3000, "12 34", "en", "s2", 5), (3001, None, None, None, None), (3002, "write to a@b.co about the offer that they have", "en", "s3", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, str(tmp_path))
    assert known.columns == docs.columns and known.count() == len(rows) - 2
    single = stages["near-duplicates"](spark, known, str(tmp_path))
    assert single.columns == docs.columns and single.where("doc_id between 2000 and 2999").count() == 1
    clean = stages["personal data"](spark, single, str(tmp_path))
    mail = clean.where("doc_id = 3002").first()
    assert "[email]" in mail.text and mail.n_chars == len(mail.text)
    assert stages["source mix"](spark, clean, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "ids", "decoded"]


def test_mixed_documents_keep_columns_of_any_name(spark):
    rows = [(i, f"word {i} of this text", "ab"[i % 2], i, -i, 2 * i, i + 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, hash long, of long, copies long, copy long")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = [tuple(r) for r in mixed.collect()]
    assert got and set(got) <= set(rows)
