"""Test URL rules and path templates. All hosts and pages are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from callveil.llm.queries import URL_RULES, url_verdicts
from callveil.llm.urls import TemplateSettings, UrlRule, classify_urls, label_pages
from tests.compare import rows
from tests.llm.corpus import random_text, read_sample_rows, with_conflicting_columns


def run_judge_urls(spark, pages, *options):
    pages_df = spark.createDataFrame(pages, "page_id bigint, url string, bad boolean")
    return classify_urls(with_conflicting_columns(pages_df), *options)


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def reference_leaves(template, pages, purity, settings=TemplateSettings()):
    """Recursively build a tree from `(page_id, segments, bad)` tuples and yield each page's ID, template and purity."""

    def get_labels(group):
        return [bad for *_, bad in group if bad is not None]

    def differs_significantly(group):
        group_labels = get_labels(group)
        other_labels = get_labels(page for page in pages if page not in group)
        if len(group) < settings.min_urls or not (
            group_labels and other_labels and len(set(labels)) == 2
        ):
            return False
        bad_rate = sum(labels) / len(labels)
        std_error = (
            bad_rate * (1 - bad_rate) * (1 / len(group_labels) + 1 / len(other_labels))
        ) ** 0.5
        return (
            abs(
                sum(group_labels) / len(group_labels)
                - sum(other_labels) / len(other_labels)
            )
            >= settings.min_z * std_error
        )

    labels = get_labels(pages)
    depth = template.count("/")
    branches = defaultdict(list)
    children = defaultdict(list)
    should_split = (
        len(pages) > settings.min_urls
        and len(labels) >= settings.min_z**2
        and len(set(labels)) == 2
    )
    should_split &= len({tuple(page[1]) for page in pages}) > 1
    for page in pages:
        branches["/".join(page[1][depth : depth + 1 if should_split else None])].append(
            page
        )
    for name, group in branches.items():
        children[
            name if not name or group == pages or differs_significantly(group) else "*"
        ] += group
    for name, group in children.items():
        group_labels, weight = get_labels(group), settings.smoothing
        smoothed = (
            purity
            if len(group_labels) == len(labels)
            else (sum(group_labels) + weight * purity) / (len(group_labels) + weight)
        )
        if name and should_split:
            yield from reference_leaves(f"{template}/{name}", group, smoothed)
        else:
            yield from (
                (page[0], f"{template}/{name}".rstrip("/"), pytest.approx(smoothed))
                for page in group
            )


def test_parses_edge_case_urls_and_matches_rules(spark):
    urls = [
        None,
        "",
        "a.net/x",
        "://",
        "http://a.net",
        "http://NET/",
        "http://É.Example.NET/en/X?q=/de/#y",
    ]
    urls += [
        "x://anet/",
        "http://example.net/en",
        "http://u@example.com:80/de/",
        "http://a.org?/fr/",
        "a://b://c.net/",
    ]
    urls += [
        "http://a.example.com/de/\n1",
        "http://a.org/fr/" + "deep/" * 20_000,
        "http://a.net/x",
        "http://a.net/x",
    ]
    pages = [(None if n % 5 == 0 else n // 2, url, None) for n, url in enumerate(urls)]
    expected = sorted(
        ((page_id, *reference_verdict(url), None) for page_id, url, _ in pages),
        key=repr,
    )
    assert rows(run_judge_urls(spark, pages, URL_RULES).drop("template")) == expected


def test_blocks_on_tie_handles_empty_input_and_rejects_invalid_verdict(spark):
    tied_rules = [UrlRule("a.org", "/", "allow"), UrlRule("org", "/x/", "block")]
    assert rows(
        run_judge_urls(spark, [(1, "http://a.org/x/", False)], tied_rules),
        "rule",
        "verdict",
    ) == [("org/x/", "block")]
    assert run_judge_urls(spark, []).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        run_judge_urls(spark, [], [UrlRule("org", "/", "maybe")])


def test_merges_similar_branches_and_pools_subtree_labels(spread_spark):
    # No single shop has enough labelled tag pages to get them blocked.
    shops = [f"http://mall.test/shop{letter}" for letter in "abcdefghijkl"]
    labelled = [(f"{shop}/item/{n}.html", False) for shop in shops for n in range(3)]
    labelled += [(f"{shop}/tag/2025-03-0{n}", True) for shop in shops for n in range(2)]
    labelled += [(f"http://spam.test/{n}", n > 0) for n in range(30)] + [
        ("http://tiny.test/tag/1", True)
    ]
    labelled += [(f"http://library.test/{n}", False) for n in range(200)]
    unseen_urls = [
        "mall.test/unseen/tag/2026-01-01",
        "mall.test/unseen/item/99.html",
        "spam.test/777",
        "tiny.test/tag/2",
    ]
    pages = [
        (n, f"http://{url}", None)
        for n, url in enumerate([*unseen_urls, "unlabelled.test/tag/1"])
    ]
    result_df = run_judge_urls(
        spread_spark, pages + [(None, *page) for page in labelled]
    ).filter("page_id IS NOT NULL")
    actual = rows(result_df, "page_id", "template", "verdict", "purity")
    assert [row[1:3] for row in actual] == [
        ("mall.test/*/tag/{date}", "block"),
        ("mall.test/*/item/{num}.html", "allow"),
        ("spam.test/{num}", "block"),
        ("tiny.test/tag/{num}", "allow"),
        ("unlabelled.test/tag/{num}", "allow"),
    ]
    weight = TemplateSettings().smoothing
    global_bad_rate = 54 / 291
    host_purity = (24 + weight * global_bad_rate) / (60 + weight)
    assert actual[0][3] == pytest.approx((24 + weight * host_purity) / (24 + weight))


def test_template_trees_match_recursive_reference_at_any_depth(spark):
    rng = random.Random(8)
    pages_by_host = defaultdict(list)
    for page_id in range(900):
        host = rng.choice([0, 2, 5, 5, 5, 9 + page_id % 40])
        path = rng.choices("abc", k=7 if host == 5 else rng.randint(0, 4))
        is_bad = rng.random() < (0.95 if path[host : host + 1] == ["a"] else 0.05)
        pages_by_host[f"h{host}.test"].append(
            (page_id, path, rng.choice([is_bad] * 5 + [None]))
        )
    pages = [
        (page_id, f"http://{host}/{'/'.join(path)}", bad)
        for host in pages_by_host
        for page_id, path, bad in pages_by_host[host]
    ]
    labels = [bad for *_, bad in pages if bad is not None]
    weight = TemplateSettings().smoothing
    expected = []
    for host, host_pages in pages_by_host.items():
        host_labels = [bad for *_, bad in host_pages if bad is not None]
        purity = (
            (sum(host_labels) + weight * sum(labels) / len(labels))
            / (len(host_labels) + weight)
            if host_labels
            else None
        )
        expected += reference_leaves(host, host_pages, purity)
    actual = sorted(
        rows(run_judge_urls(spark, pages), "page_id", "template", "purity", "verdict")
    )
    assert [row[:3] for row in actual] == sorted(expected)
    assert all(
        (actual[page_id][3] == "block") == (path[5] == "a")
        for page_id, path, _ in pages_by_host["h5.test"]
    )


def test_labels_pages_by_visible_text_only(spark):
    text = random_text(1, 60)
    pages = [
        f"<p>{text}</p>",
        f"<script>{text}</script><!-- {text} -->",
        text.replace(" ", "### "),
        "",
        None,
    ]
    pages += [f"<P>{text}" * 2000 + "<script>never closed"]
    pages_df = spark.createDataFrame(
        enumerate(pages), "page_id int, html string"
    ).selectExpr("*", "'u' AS url")
    assert [bad for _, bad in rows(label_pages(pages_df), "page_id", "bad")] == [
        False,
        True,
        True,
        True,
        None,
        False,
    ]
    url_rows = [
        (0, "http://Casino-7.test/", text),
        (1, "http://Casino-7.test/", None),
        (2, None, text),
    ]
    urls_df = with_conflicting_columns(
        spark.createDataFrame(url_rows, "page_id int, url string, html string")
    )
    assert rows(label_pages(urls_df), "page_id", "bad") == [
        (0, False),
        (1, None),
        (2, False),
    ]
    assert label_pages(urls_df.limit(0)).isEmpty()


def test_url_verdicts_classifies_every_sample_page(spark, sample_dir):
    expected = {
        page["page_id"]: reference_verdict(page["url"])
        for page in read_sample_rows(sample_dir, "pages")
    }
    actual = url_verdicts(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (page_id, *reference[:3]) for page_id, reference in expected.items()
    )
    for row in actual:
        template_verdict = (
            "block" if row.purity >= TemplateSettings().max_purity else "allow"
        )
        assert row.verdict == (
            expected[row.page_id][3] if row.rule else template_verdict
        )
