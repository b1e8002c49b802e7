"""Page text and personal data on made-up pages, names and numbers."""

import random
import re

import pyarrow as pa

from propflow.llm import disclosure, page_text
from propflow.llm.arrow_text import slices

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body>
<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>{body}
<aside>More</aside><form>Search</form><section id="comments"><p>First!</p></section><footer>&copy; x</footer></body></html>"""


def test_article_alone_is_left(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>one <b>bo</b>ld\n text<br>two<p>three &lt;x&gt;<div class='ad'>buy</div></article>"
    plain = "<div><p>Shared slogan</p><p>own {}</p></div>"
    pages = [(1, "http://a.b/x/1", PAGE.format(body=article)), (2, "http://a.b/x/2", PAGE.format(body=article)),
             (3, "http://c.d/1?q=1", PAGE.format(body=plain.format(1))), (4, "http://c.d/2", PAGE.format(body=plain.format(2))),
             (5, None, None), (6, "no url", "just text &am"), (7, "http://c.d/2", PAGE.format(body=plain.format(2)))]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, text string").coalesce(1)
    got = {r.page_id: r.text for r in page_text.extract_main_text(frame).collect()}
    assert got[1] == got[2] == "A & B one bold text two three <x>"
    assert (got[3], got[4], got[7]) == ("own 1", "own 2", "own 2")
    assert (got[5], got[6]) == ("", "just text &am")
    assert page_text.extract_main_text(frame.limit(0)).count() == 0


def test_every_page_of_the_table(spark, sf):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    rows = page_text.pages_main_text(spark, sf).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    assert all(r.text and len(r.text) == r.n_chars and "<p>" not in r.text for r in rows)


def test_longest_common_subsequence():
    pick = random.Random(6)
    for _ in range(200):
        a, b = (pick.choices("abcd", k=pick.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


def plain_search(text):
    """The patterns applied as they are written, without care for speed."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", *m.span())] if 16 <= len(digits) <= 19 and luhn(digits) else []
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_as_written():
    pick = random.Random(8)
    parts = ["a", "é", "@", "b.c", ".", "-", "+1", "4", "12", "255", "256", " ", "(", "x@y.z", "@@", "1.2.3.4", "4111111111111111", "😀", "_", "%"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert disclosure.find_personal_data(text) == plain_search(text), text


def test_terms_that_name_a_person_go_too(spark):
    pick = random.Random(9)
    word = lambda: "w" + "".join(pick.choices("abcdefgh", k=3))
    rows = [(i, " ".join(word() for _ in range(30))) for i in range(300)]
    rows += [(1000 + i, f"{word()} {word()} Zoltanius, jo@example.com {word()} {word()}") for i in range(6)]
    rows += [(2000, "Nobody but Zoltanius knew"), (2001, None), (2002, "call +1 202 555 0100 now"), (2002, "call +1 202 555 0100 now")]
    copies = [(3000 + i, "Quintarelle writes from 10.0.0.1 here") for i in range(20)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + copies], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in disclosure.mark_personal_data(docs).collect()}
    assert got[2000].spans == "term:11:20" and got[2000].base == ""
    assert got[3000].spans == "ip:24:32"  # copies of one text are one piece of evidence
    assert got[2002].n_phone == 1 and got[2002].clean_text == "call <phone> now" and got[2001].spans == ""
    assert got[5].spans == "" and got[5].clean_text == got[5].text
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert disclosure.mark_personal_data(docs.limit(0)).count() == 0


def test_terms_anywhere_in_few_texts(spark):
    """Made-up names and addresses: far from the entity, short, with digits, or in a repeated line."""
    pick = random.Random(10)
    fill = lambda n: " ".join("w" + "".join(pick.choices("abcdefgh", k=2)) for _ in range(n))
    texts = [fill(60) for _ in range(400)]
    texts += [f"Zoltanius {fill(60)} jo@example.com {fill(9)}" for _ in range(2)]
    texts += [f"{fill(20)} Write to Xu or agent7 at 10.0.0.1 now {fill(20)}" for _ in range(12)]
    texts += [f"Oncely {fill(20)} al@example.com"] * 3 + ["Xu, agent7 and Oncely"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits = {r.term: r.bits for r in disclosure.disclosing_terms(docs).collect()}
    assert {"Zoltanius", "Xu", "agent7"} - set(bits) == set()
    assert "Oncely" not in bits and not any(t.startswith("w") for t in bits)
    last = disclosure.mark_personal_data(docs).where(f"doc_id = {len(texts) - 1}").first()
    assert last.spans == "term:0:2,term:4:10"


def test_very_long_numbers():
    zeros = "0" * 5000  # made up: an address with one endless part, and one that is no address
    assert disclosure.find_personal_data(f"{zeros}1.2.3.4 {zeros}.9.9.9 1.1.{'7' * 5000}.1") == [
        ("ip", 0, 5007), ("ip", 5008, 5008 + 5006)]


def test_texts_travel_once_and_nulls_stay(spark, monkeypatch):
    # Made-up address, for the test only.
    docs = spark.createDataFrame([(1, "Mail to ann@example.org now", 7), (2, None, 8)], "doc_id long, text string, n int")
    passed, mark = [], disclosure.mark_personal_data
    monkeypatch.setattr(disclosure, "mark_personal_data", lambda rows: (passed.append(rows.schema), mark(rows))[1])
    assert sorted(map(tuple, disclosure.sanitise(docs).collect())) == [(1, "Mail to <email> now", 7), (2, None, 8)]
    assert "text" not in passed[0]["row_"].dataType.names


def test_texts_are_taken_a_megabyte_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 1000] * 4000})
    parts = list(slices(batch, "text"))
    assert sum(map(len, parts)) == 4000 and max(map(len, parts)) <= 1000
