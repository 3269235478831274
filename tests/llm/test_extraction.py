"""Tests for HTML main text extraction and license detection on synthetic documents."""

import re

import pytest

from tallyflow.llm.html_extraction import extract_main_text
from tallyflow.llm.license_templates import TEMPLATES, Template
from tallyflow.llm.licenses import scan_licenses
from tests.llm.made_up import collect_by_id, make_corpus, generate_prose

ARTICLE_TEXT = " ".join(
    ["It was the first day of the fair, and all of the town had come to see it."] * 3
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News of the day</a></ul>"
PAGES = {
    "references and white space": (
        "<article><h1>A &amp;amp; B</h1><p>caf&eacute;\n\t&#x41;<b>b</b>c<br>d&nbsp;e<p>1 < 2",
        "A &amp; B café Abc d e 1 < 2",
    ),
    "unread elements": (
        "<title>t</title><script>x='</p><article>no'</script><main>a<style>p{}</style>b"
        "<!-- <p>c --><span hidden>d</span><p style='display: none'>e<p>f"
        "<svg><text>g</text></svg></main>",
        "ab f",
    ),
    "furniture within and around an article": (
        f"<body class='has-sidebar'><header><h1>Site</h1></header><div>{ARTICLE_TEXT}</div><article>"
        f"<header><h1>Title</h1>By Nobody</header><p>One.<div class='ad-slot'>{ARTICLE_TEXT}</div><p>Two."
        f"<form>{ARTICLE_TEXT}</form>{MENU_HTML}<section id=userComments><article><header><h1>Re</h1></header>"
        f"{ARTICLE_TEXT}</article></section></article><aside><article>{ARTICLE_TEXT}</article></aside>",
        "Title One. Two.",
    ),
    "no marks at all": (
        f"{MENU_HTML}<div>Today</div><h2>Fair</h2><p>{ARTICLE_TEXT}<p>Short.<p>{ARTICLE_TEXT}<p>Print{MENU_HTML}"
        f"<p>{'cheap pills watches loans ' * 9}",
        f"Fair {ARTICLE_TEXT} Short. {ARTICLE_TEXT}",
    ),
    "a label between link lists in an article": (
        f"<article><p>{ARTICLE_TEXT}<p>The end.{MENU_HTML}<p>More like this{MENU_HTML}</article>",
        f"{ARTICLE_TEXT} The end.",
    ),
    "a page wrapped in a form": (
        "<form>Search<div><article>Text.</article></div></form>",
        "Text.",
    ),
    "a brief page": (
        f"{MENU_HTML}<div>{ARTICLE_TEXT[:73]}</div>{MENU_HTML}",
        ARTICLE_TEXT[:73],
    ),
    "a teaser beside the text": (
        f"<article>Next story</article>{MENU_HTML}<p>{ARTICLE_TEXT * 8}",
        ARTICLE_TEXT * 8,
    ),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>{ARTICLE_TEXT}</footer>", ""),
    "broken on purpose": ("</div><![x]><article><p>a</i></b><<p>b<a href='", "a< b"),
    "deep and long": ("<article>" + "<div>word " * 20_000, " ".join(["word"] * 20_000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = make_corpus(spark, [html for html, _ in PAGES.values()]).withColumnRenamed(
        "text", "html"
    )
    results = collect_by_id(extract_main_text(pages), "text", "block_ends")
    return {name: results[i] for i, name in enumerate(PAGES)}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name][0] == PAGES[name][1]


def test_reports_block_end_offsets(extracted):
    assert extracted["furniture within and around an article"][1] == [5, 10, 15]


def get_template_text(template: Template) -> str:
    return template.text.replace("{", "").replace("}", "")


def test_distinguishes_each_template_from_similar_licenses(spark):
    docs = [
        f"é😀 {generate_prose(0, 30)}\n{get_template_text(template)}\n{generate_prose(1, 9)}"
        for template in TEMPLATES
    ]
    for doc_id, (matches,) in collect_by_id(
        scan_licenses(make_corpus(spark, docs)), "licenses"
    ).items():
        ((license, coverage, start, end),) = matches
        assert (license, coverage) == (TEMPLATES[doc_id].license, 1.0)
        assert docs[doc_id][start:end] == get_template_text(TEMPLATES[doc_id]).strip(
            " \n./"
        )


def test_detects_edited_and_repeated_licenses_without_false_positives(spark):
    mit = get_template_text(TEMPLATES[0])
    edited = mit.replace("free of charge, ", "").replace(
        "THE AUTHORS", "MADE UP LTD AND FRIENDS"
    )
    docs = [
        "# " + edited.lower().replace("\n", "\n# "),
        mit[: len(mit) // 2],
        "All rights reserved. " * 30 + "Licensed under the MIT license.",
        "Released under the Made Up License. Licensed under CC BY-XY 4.0.",
        "all rights",
        "reserved",
    ]
    actual = collect_by_id(scan_licenses(make_corpus(spark, docs)), "licenses")
    names = {
        doc_id: [match[0] for match in matches]
        for doc_id, (matches,) in actual.items()
        if matches
    }
    assert names == {0: ["MIT"], 2: ["All-Rights-Reserved"] * 30 + ["MIT"]}
    ([(_, coverage, _, _)],) = actual[0]
    assert 0.95 < coverage < 1


def get_full_license_text(license: str) -> str:
    texts = (
        get_template_text(template)
        for template in TEMPLATES
        if template.license == license
    )
    return " ".join(max(texts, key=len).split())


@pytest.mark.parametrize(
    "license, ending",
    [
        ("BSD-2-Clause", "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"),
        ("ISC", "THE USE OR PERFORMANCE OF THIS SOFTWARE"),
        ("Unlicense", "please refer to https://unlicense.org"),
    ],
)
def test_span_and_coverage_include_the_warranty_disclaimer(spark, license, ending):
    text = f"{get_full_license_text(license)} {generate_prose(0, 30)}"
    # The modified disclaimer is synthetic test data.
    docs = make_corpus(spark, [text, text.replace("IN NO EVENT", "ON EVERY MONDAY")])
    actual = collect_by_id(scan_licenses(docs), "licenses")
    ([(name, coverage, start, end)],) = actual[0]
    assert (name, coverage, start) == (license, 1.0, 0)
    assert text[:end].endswith(ending)
    ([(name, coverage, _, _)],) = actual[1]
    assert name == license and 0.95 < coverage < 1


def test_missing_clause_prevents_match_despite_shared_disclaimer(spark):
    zero_clause = re.sub(
        r", provided that .*? all copies", "", get_full_license_text("ISC")
    )
    one_clause = re.sub(
        r"2\. Redistributions .*? the distribution\.",
        "",
        get_full_license_text("BSD-2-Clause"),
    )
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, [zero_clause, one_clause])), "licenses"
    )
    assert actual == {0: ([],), 1: ([],)}


def test_supports_custom_templates(spark):
    docs = make_corpus(spark, ["For the eyes of staff only."])
    result = scan_licenses(docs, [Template("Staff", "for the eyes of {staff} only")])
    assert collect_by_id(result, "licenses") == {0: ([("Staff", 1.0, 0, 26)],)}
    assert collect_by_id(scan_licenses(docs, []), "licenses") == {0: ([],)}
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(docs, [Template("Staff", "staff only")])
