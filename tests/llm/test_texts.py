"""Personal data, page text and toxicity on rows made up for these tests."""

import random

from pyspark.sql import functions as F

from plover.llm import page_text, personal_data, toxicity
from tests.llm.conftest import make_docs, sentence


def kinds(text):
    return [(kind, text[start:end]) for kind, start, end, _ in personal_data.find_spans(text)]


def test_checksums_decide_on_cards_and_accounts():
    assert kinds("card 4111 1111 1111 1111 now") == [("card", "4111 1111 1111 1111")]
    assert kinds("card 4111 1111 1111 1112 now") == []
    assert ("iban", "GB82WEST12345698765432") in kinds("iban GB82WEST12345698765432")
    assert not [k for k, _ in kinds("iban GB83WEST12345698765432") if k == "iban"]


def test_accounts_end_at_their_countrys_length():
    # Published example numbers in made-up texts.
    for number in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"):
        for text in (f"pay {number} BIC COBADEFFXXX", f"{number} 500 EUR", f"REF AB12 CD34 {number} A"):
            assert [found for kind, found in kinds(text) if kind == "iban"] == [number], text


def test_other_kinds():
    text = "mail a.b@example.org, host 10.0.0.255 not 10.0.0.256, call +49 (30) 123-4567 é"
    assert kinds(text) == [("email", "a.b@example.org"), ("ip", "10.0.0.255"),
                           ("phone", "+49 (30) 123-4567")]


def test_redaction_keeps_rows_and_columns(docs, spark):
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    one = make_docs(spark, [(1, "write to a@b.cd now"), (2, None), (3, "")])
    found = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(one).collect()}
    assert found == {1: "write to [EMAIL] now", 2: None, 3: ""}


def test_page_text(spark):
    body = "".join(f"<p>Paragraph {i} says, in plain words, what happened &amp; why it\n matters.</p>"
                   for i in range(5))
    page = ("<html><head><title>t</title><style>p {}</style></head><body><nav><a href='/'>Home</a></nav>"
            f"<article>{body}</article><script>var x = '<p>no</p>';</script>"
            "<footer>All rights reserved</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<div")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r for r in page_text.extract_pages(pages).collect()}
    want = " ".join(f"Paragraph {i} says, in plain words, what happened & why it matters."
                    for i in range(5))
    assert found[1]["text"] == want and found[1]["n_chars"] == len(want)
    assert found[2]["text"] == found[3]["text"] == ""
    assert len(found) == 4


#: Made up for the tests, as are the pages around it.
STORY = ("<p>It rained all day, and the river, already high, rose over the lower road. "
         "People left early, said the mayor.</p>")
PLAIN = STORY[3:-4]


def test_page_text_takes_all_articles_and_drops_links():
    page = (f"<main><p class='lead'>A short introduction.</p><article><h1>Flood</h1>{STORY * 3}"
            "<ul><li>Two roads</li><li>One bridge</li></ul>"
            "<div class='more'><a href='/a'>Read more</a> | <a href='/b'>Send</a></div>"
            f"<article><h2>Later</h2>{STORY}</article></article></main><article>{STORY * 2}</article>"
            "<div>Page 1</div>")
    assert page_text.main_text(page) == " ".join(
        ["A short introduction. Flood", *[PLAIN] * 3, "Two roads One bridge Later", *[PLAIN] * 3])


def test_page_text_survives_marked_wrappers():
    article, menu = f"<article>{STORY * 2}</article>", "<nav><a href='/'>Home</a></nav>"
    for wrapper in ("div class='site has-sidebar'", "div class='comments-open'", "div id='search'", "form"):
        for inner in (article, f"<div>{STORY * 2}</div>"):
            page = f"<{wrapper}>{menu}{inner}<footer>All rights reserved.</footer></{wrapper.split()[0]}>"
            assert page_text.main_text(page) == f"{PLAIN} {PLAIN}", wrapper
    comments = "<article><p>I agree, and so does everyone here.</p></article>" * 90
    for inner in (article, f"<div>{STORY * 2}</div>"):
        assert page_text.main_text(f"{inner}<div id='comments'>{comments}</div>") == f"{PLAIN} {PLAIN}"


def test_page_text_keeps_all_of_an_article():
    long = f"<p>{PLAIN * 4}</p>"
    page = (f"<nav><a href='/'>Home</a></nav><article>{long * 2}<blockquote>Go now</blockquote>{long}"
            f"<pre>x = 1</pre><p><a href='/map'>The map of the roads</a></p>{long}"
            "<ul><li><a href='/a'>More</a></li><li><a href='/b'>Other</a></li></ul></article>")
    want = [PLAIN * 4] * 2 + ["Go now", PLAIN * 4, "x = 1", "The map of the roads", PLAIN * 4]
    assert page_text.main_text(page) == " ".join(want)


def test_page_text_takes_odd_quotes_as_part_of_a_tag():
    for tag in ("<p data-x=Bob's>", '<p class="x>', "<p title='a > b'>", '<p data-x="<b>y</b>">'):
        page = f"<article>{STORY}{tag}Short.</p>{STORY}</article>"
        assert page_text.main_text(page) == f"{PLAIN} Short. {PLAIN}", tag


def test_toxicity_ignores_labels_of_other_documents(spark, monkeypatch):
    rng = random.Random(5)
    docs = make_docs(spark, [(i, sentence(rng, 20) + " fool" * (i % 3 == 0)) for i in range(600)])
    own = [(i, int(i % 3 == 0)) for i in range(600)]
    others = [(i, int(i % 2)) for i in range(10_000, 14_000)]
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 150)
    monkeypatch.setattr(toxicity, "CLEAN_SAMPLE", 300)
    models = [toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
              for rows in (own, own + others)]
    assert models[0][0] == models[1][0] and len(models[0][1])
    assert all((a == b).all() for a, b in zip(models[0][1:], models[1][1:]))


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(3)
    texts = [(i, sentence(rng, 40) + (" you awful nasty fool" if i % 3 == 0 else "")) for i in range(900)]
    docs = make_docs(spark, texts + [(None, None), (2_000, ""), (3, "repeated id")])
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(900)] + [(5_000, 1), (1, None), (None, 1)],
        "doc_id long, toxic int")
    score = toxicity.scorer(spark, toxicity.train(docs, labels))
    rows = docs.select("doc_id", score("text").alias("score"),
                       (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")).collect()
    assert len(rows) == 903 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in held)
    assert right > 0.95 * len(held)
    untaught = toxicity.scorer(spark, toxicity.train(docs, labels.limit(0)))
    assert {r["s"] for r in docs.select(untaught("text").alias("s")).collect()} == {0.5}


def test_toxicity_keeps_the_labels_shares_when_sampling(spark, monkeypatch):
    rng = random.Random(4)
    docs = make_docs(spark, [(i, sentence(rng, 5)) for i in range(1_000)])  # nothing to learn from
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1_000)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 60)
    monkeypatch.setattr(toxicity, "CLEAN_SAMPLE", 60)
    score = toxicity.scorer(spark, toxicity.train(docs, labels))
    mean, flagged = docs.select(score("text").alias("s")).agg(
        F.avg("s"), F.avg((F.col("s") >= 0.5).cast("int"))).first()
    assert 0.05 < mean < 0.2 and flagged < 0.05
