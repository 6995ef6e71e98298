"""Main text extraction on small made-up pages."""

from pyspark.sql import functions as F

from tagcast.llm.main_text import PageWeights, fit_page_weights, main_text, main_text_column

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home page</a></li><li>More links here</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy now cheap things.</div>
<%s><h1>Mills &amp; rivers&nbsp;%d</h1><p><b>One.<br><p>Be<i>low</i> the   old
 mill.</p><div class='ad'>Ad inside text.</div><div><p>Last.</p></div></%s>
<section class="comments"><p>I liked it very much indeed, thanks a lot.</p></section>
<form><label>Your name</label><button>Send it</button></form><footer>&copy; The mill company of the river</footer></body></html>"""
TEXT = "Mills & rivers %d\nOne.\nBelow the old mill.\nLast."


def test_learned_and_plain_weights(spark):
    rows = [(i, PAGE % ("article", i, "article")) for i in range(30)] + [(40, PAGE % ('div class="content"', 40, "div"))]
    rows += [(50, None), (51, ""), (52, "<nav>Menu only</nav>"), (53, "<article><p>Cut off <a hre"), (1, rows[1][1]), (54, "<" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    weights = fit_page_weights(pages)
    got = [(row["page_id"], row["text"]) for row in pages.select("page_id", main_text_column(F.col("html"), weights).alias("text")).collect()]
    expected = {50: "", 51: "", 52: "", 53: "Cut off"}
    for page_id, text in got:
        if page_id != 54:
            assert text == expected.get(page_id, TEXT % page_id), page_id
    assert main_text(PAGE % ("main", 7, "main"), PageWeights()) == TEXT % 7
    assert fit_page_weights(pages.limit(0)).contexts == {}


def test_named_boxes_inside_marked_content(spark):
    page = """<body><nav>Home page</nav><%s><h1>Mill</h1><div class="entry-body"><p>One.</p><section id="part"><p>Two.</p></section>
<ul class="points"><li>Three.</li></ul><table class="data"><tr><td>Four.</td></tr></table><div class="share">Send it</div></div></%s>
<div class="legal">All of this is ours.</div></body>"""
    text = "Mill\nOne.\nTwo.\nThree.\nFour."
    pages = spark.createDataFrame([(page % ("article", "article"),), (page % ("main", "main"),)] * 10, "html string")
    weights = fit_page_weights(pages)
    assert main_text(page % ("article", "article"), weights) == text
    # A box that is mostly used outside the content still counts inside it.
    assert main_text('<article><h1>Mill</h1><div class="legal">Five.</div></article>', weights) == "Mill\nFive."
    # Pages without marks gain from what the boxes hold elsewhere.
    assert main_text(page % ("div", "div"), weights).endswith("One.\nTwo.\nThree.\nFour.")
