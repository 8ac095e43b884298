from collections import Counter

import pytest

from hopboard.llm.queries import URL_RULES, url_verdicts
from hopboard.llm.url_filter import classify_urls, label_junk_pages, fit_url_templates
from tests.expected import read_rows, collect_rows
from tests.llm.corpus import random_text, table


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), page_id="int64", url="string")


def learn(spark, rows):
    return fit_url_templates(table(spark, rows, url="string", bad="bool"))


def test_templates_generalise_merge_and_block_per_host(spark, large_cluster):
    slugs = [a + b for a in "abcde" for b in "abcd"]
    sections = {
        "news": False,
        "blog": False,
        "help": False,
        "tag": True,
        "search": True,
    }
    rows = [
        (f"http://a.test/{name}/{slug}", is_bad)
        for name, is_bad in sections.items()
        for slug in slugs
    ]
    rows += [
        (f"http://b.test/{name}/p{n}.html", False)
        for name in ("tag", "wiki")
        for n in range(20)
    ]
    rows += [
        (f"http://spam.test/{name}/{n}", True) for name in ("x", "y") for n in range(20)
    ]
    rows += [(f"http://spam.test/unfetched/{n}", None) for n in range(20)]
    rows += [("http://once.test/a", True)] * 50 + [(None, True)]
    expected = {
        "https://A.test/tag/unseen?q=1": ("/{worse}/{*}", "block"),
        "http://a.test/news/unseen": ("/{*}/{*}", "allow"),
        "http://a.test/blog/aa/": ("/{*}/{*}", "allow"),
        "http://a.test/tag/aa/deeper": ("/{worse}/{*}/{*}", "allow"),
        "http://b.test/tag/p999.html": ("/{*}/p{n}.html", "allow"),
        "http://spam.test/z/77": ("/{*}/{n}", "block"),
        "http://spam.test/unfetched/1": ("/unfetched/{n}", "allow"),
        "http://once.test/a": ("/{*}", "allow"),
        "http://new.test": ("", "allow"),
    }
    actual = classify_urls(make_pages_df(spark, expected), learn(spark, rows))
    actual = sorted(collect_rows(actual, "page_id", "template", "verdict", "purity"))
    assert [row[1:3] for row in actual] == list(expected.values())
    host_purity = (0 + 4 * 81 / 182) / (60 + 4)
    assert actual[0][3] == pytest.approx((40 + 4 * host_purity) / (40 + 4))


def test_applies_rules_to_edge_case_urls_without_labels(spark):
    deep_path = "/é\n" * 30_000
    expected = {
        "http://X.Example.COM/en/1?a=/b": (
            "x.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://net/es/": ("example.com", "", None, "allow"),
        "://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://u@É.net:80/es/": ("u@É.net:80", "/es/", None, "allow"),
        f"x://net/es{deep_path}": ("net", f"/es{deep_path}", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    template_tree = learn(spark, [])
    urls = table(
        spark, [(None, url) for url in expected] * 2, page_id="int64", url="string"
    )
    actual = collect_rows(
        classify_urls(urls, template_tree, URL_RULES), "host", "path", "rule", "verdict"
    )
    assert Counter(actual) == Counter([*expected.values()] * 2)
    assert classify_urls(make_pages_df(spark, []), template_tree).collect() == []


def test_low_content_and_noisy_pages_are_labelled_bad(spark):
    bodies = [
        f"<p>{random_text(1, 60)}",
        f"<script>{random_text(1, 60)}</script>few",
        random_text(1, 60).replace(" ", " | "),
        None,
    ]
    rows = [("u", body) for body in [*bodies, "<script" + "<a" * 50_000]]
    labelled_df = label_junk_pages(table(spark, rows, url="string", html="string"))
    assert collect_rows(labelled_df, "bad") == [
        (False,),
        (True,),
        (True,),
        (None,),
        (True,),
    ]


def test_classifies_every_sample_page(spark, sample_dir):
    actual = collect_rows(url_verdicts(spark, sample_dir), "page_id", "host", "verdict")
    expected_hosts = [
        (row["page_id"], row["url"].split("/")[2])
        for row in read_rows(sample_dir, "pages")
    ]
    assert sorted(row[:2] for row in actual) == expected_hosts
    assert {row[2] for row in actual} == {"allow", "block"}
