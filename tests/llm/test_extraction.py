import itertools
import random
import time

import numpy as np

from citymesh.llm import transcripts as C
from citymesh.llm.html_text import extract_text, page_text


def test_layout():
    # Made-up pages with omitted end tags and hidden parts.
    assert page_text("<p>One <b>two</b>\n three<br>four<p>five &amp; six") == "One two three\nfour\n\nfive & six"
    assert page_text("<ul><li>a<li>b<ol start=4><li>c<li>d</ol></ul>") == "- a\n- b\n  4. c\n  5. d"
    assert page_text("<table><tr><th>Name<th>Qty<tr><td>fig<td>12</table>") == "Name | Qty\nfig  | 12"
    hidden = "<head><title>t</title></head><script>if (a</b>)</script><div style='display: none'>x<p>y</p></div><i hidden>z</i>"
    assert page_text(f"{hidden}<p>seen") == "seen"
    assert page_text("<pre>a\n  b</pre>") == "a\n  b"
    assert page_text("") == page_text("<!-- c -->") == "" and page_text("a < b") == "a < b"
    assert page_text("<div>" * 5000 + "deep") == "deep"


def test_formulas_and_drawings_are_read():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>\\frac</annotation></semantics></math>"
    assert page_text(f"<p>So {formula}.") == "So x= 1 2 ."
    drawing = (
        "<svg><title>t</title><desc>d</desc><defs><text>e</text></defs><style>f</style><path d='M0'/>"
        "<text>Jan</text><text>Feb<tspan x='0'>2024</tspan></text><text display='none'>g</text></svg>"
    )
    assert page_text(f"<p>Sales{drawing}rose<p>again") == "Sales Jan Feb 2024 rose\n\nagain"
    assert page_text("<desc>seen</desc>") == "seen"


def test_extract_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old"), (2, "", None)], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "a"), (2, None), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_cells_over_several_rows_and_hidden_parts():
    spans = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td rowspan=2 colspan=2>e<tr><td>f<td>g</table>"
    assert page_text(spans) == "a | b | c\n  | d | e |\nf | g |   |".replace(" |   |", "")
    details = "<details>x<summary>More</summary><p>y</details><details open><summary>Less</summary>z</details>"
    assert page_text(details) == "More\nLess\nz"
    sheet = "<style>/* .d{display:none} */ .a, #b , i.c{display:none} @media print{.d{display:none}} p .d{visibility:hidden}</style>"
    body = "<p class='x a'>1</p><p id=b>2</p><i class=c>3</i><b class=c>4</b><i class=d>5</i>"
    assert page_text(sheet + body) == "45"


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.process_time()
        assert len(page_text("<font><div>x</div>" * n)) == 2 * n - 1
        return time.process_time() - start

    assert seconds(16000) < 8 * seconds(4000) + 0.1


def test_column_names_with_dots(spark):
    pages = spark.createDataFrame([("en", "<p>a")], ["meta.lang", "raw`html"])
    assert extract_text(pages, "raw`html").collect() == [("en", "a")]


def test_without_transcripts_there_are_no_roles(spark):
    none = spark.createDataFrame([], f"id long, turns {C.TURNS}, markers array<string>, text string")
    model = C.train(none)
    assert C.parse_transcripts(none, model, "id").count() == 0
    assert model.turns("User: hi\nthere") == [{"role": "", "text": "User: hi\nthere"}]


def test_most_likely_path_equals_trying_all():
    # A small made-up model; its path must score as high as the best of all paths.
    rng = np.random.default_rng(5)
    states = [("a", True), ("a", False), ("b", True)]
    lines = ["x: one", "two?", "y: three", "four"]
    seen = [sorted({C._observe(line)[k] for line in lines}) for k in range(3)]
    emissions = [{v: np.log(rng.random(3)) for v in values} for values in seen]
    model = C.SpeakerModel(states, np.log(rng.random(3)), np.log(rng.random((3, 3))), emissions, [np.log(rng.random(3)) for _ in range(3)], frozenset())

    def score(path):
        total = model.start[path[0]] + sum(model.steps[a, b] for a, b in zip(path, path[1:]))
        return total + sum(emissions[k][v][s] for s, line in zip(path, lines) for k, v in enumerate(C._observe(line)))

    best = max(itertools.product(range(3), repeat=len(lines)), key=score)
    assert model.roles(lines) == [states[s] for s in best]


def test_roles_are_recovered_on_unseen_transcripts(spark):
    # Invented chats: the user asks short questions, the assistant answers at length over several lines.
    rng = random.Random(1)
    rows = []
    for i in range(200):
        user, bot = rng.choice([("User: ", "Assistant: "), ("[me] ", "[ai] ")])
        turns = []
        for _ in range(rng.randrange(1, 4)):
            turns.append(("user", "what is " + "this " * rng.randrange(1, 5) + "?"))
            turns.append(("assistant", "\n".join("it is a long answer with many words " * 2 + "." for _ in range(rng.randrange(1, 4)))))
        marks = [user if role == "user" else bot for role, _ in turns]
        rows.append((i, turns, marks, "\n".join(m + t for m, (_, t) in zip(marks, turns))))
    chats = spark.createDataFrame(rows, f"id long, turns {C.TURNS}, markers array<string>, text string")
    model = C.train(chats.where("id < 150"))
    got = {r.id: [tuple(t) for t in r.turns] for r in C.parse_transcripts(chats.where("id >= 150"), model, "id").collect()}
    assert got == {i: [(role, t.strip()) for role, t in turns] for i, turns, _, _ in rows[150:]}
    # A missing marker is made up for by the form of the line.
    assert [t["role"] for t in model.turns("User: what is this ?\n" + rows[0][1][1][1])] == ["user", "assistant"]
    odd = spark.createDataFrame([(1, None), (2, " \n"), (None, "User: hi ?")], "id long, text string")
    assert {(r.id, len(r.turns)) for r in C.parse_transcripts(odd, model, "id").collect()} == {(1, 0), (2, 0), (None, 1)}
