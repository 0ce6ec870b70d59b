"""Test URL rules on hand-computed cases and URL models on held-out data. All URLs are synthetic."""

import math
from collections import Counter
from statistics import fmean

import pytest

from tests.helpers import make_dataframe, collect_sorted_rows
from tests.llm.corpus import words
from wardmart.llm.queries import URL_RULES
from wardmart.llm.url_filter import apply_rules, classify_urls
from wardmart.llm.url_model import UrlModel, fit_markov_model

PAGES_SCHEMA = "page_id long, url string, host string, verdict string, rejected string"
URL_PARSE_CASES = {
    "https://WWW.Example.ORG/es/1?x=/y#z": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
    "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
    "http://a.com/FR/": ("a.com", "/FR/", None, None),
    "http://Ä.org?to=http://b.org/": ("Ä.org", "", None, None),
    "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return make_dataframe(
        spark, [(n, url, "x", "x", "x") for n, url in enumerate(urls)], PAGES_SCHEMA
    )


def trigrams(url):
    padded = f"\x02\x02{url}\x03"
    return [padded[i : i + 3] for i in range(len(url) + 1)]


def witten_bell_probability(urls, ngram):
    """Compute the Witten-Bell probability of an n-gram's last character from the definition."""
    observed_trigrams = (trigram for url in urls for trigram in trigrams(url))
    next_counts = Counter(
        trigram[-1]
        for trigram in observed_trigrams
        if trigram[:-1].endswith(ngram[:-1])
    )
    backoff_prob = (
        witten_bell_probability(urls, ngram[1:]) if ngram[1:] else 1 / 0x110000
    )
    if not next_counts:
        return backoff_prob
    return (next_counts[ngram[-1]] + len(next_counts) * backoff_prob) / (
        next_counts.total() + len(next_counts)
    )


def test_longest_matching_rule_takes_precedence(spark):
    actual = collect_sorted_rows(apply_rules(pages(spark, URL_PARSE_CASES), URL_RULES))
    assert [row[2:] for row in actual] == list(URL_PARSE_CASES.values())


def test_unmatched_urls_are_classified_by_similarity_to_rule_matches(
    spark, scratch, chance
):
    def make_url(is_spam, domain):
        subdomain = (
            f"win{chance.randrange(999)}-casino" if is_spam else words(chance, 1)[0]
        )
        return f"https://{subdomain}.{domain}/{words(chance, 1)[0]}"

    spam_labels = [i % 2 == 1 for i in range(800)]
    urls = [
        make_url(is_spam, "bad.test" if is_spam else "ok.test")
        for is_spam in spam_labels[:600]
    ]
    urls += [make_url(is_spam, "new.test") for is_spam in spam_labels[600:]]
    urls += [None, "", "https://new.test/" + "😀x" * 20_000, *[urls[0]] * 400]
    rules = {"ok.test/": "allow", "bad.test/": "block"}
    actual = (
        classify_urls(pages(spark, urls), rules, scratch).orderBy("page_id").collect()
    )

    assert len(actual) == len(urls)
    assert all(0 <= row.block_probability <= 1 and row.verdict for row in actual)
    unmatched = list(zip(actual[600:800], spam_labels[600:]))
    assert sum((row.verdict == "block") == is_spam for row, is_spam in unmatched) >= 195
    assert (
        sum((row.block_probability - is_spam) ** 2 for row, is_spam in unmatched) / 200
        < 0.05
    )


def test_rare_word_remains_predictive_in_large_training_set(spark, scratch):
    rare_words = {"ok.test": "kvjxzq", "bad.test": "qzxjvk"}
    urls = [
        f"https://{host}/{'page/' * 40}{n}" for host in rare_words for n in range(4000)
    ]
    urls += [
        f"https://{host}/{word}/{n}"
        for host, word in rare_words.items()
        for n in range(10)
    ]
    urls += [f"https://new.test/{word}/1" for word in rare_words.values()]
    result_df = classify_urls(
        pages(spark, urls), {"ok.test/": "allow", "bad.test/": "block"}, scratch
    )
    allowed, blocked = result_df.filter("rule IS NULL").orderBy("page_id").collect()
    assert (allowed.verdict, blocked.verdict) == ("allow", "block")
    assert allowed.block_probability < 0.1 and blocked.block_probability > 0.9


@pytest.mark.usefixtures("as_if_large")
def test_model_matches_witten_bell_and_prunes_ngrams_below_min_count(
    spark, scratch, chance
):
    urls = [
        "".join(chance.choices("ab😀", [5, 2, 1], k=chance.randint(0, 9)))
        for _ in range(150)
    ]
    urls_df = make_dataframe(spark, zip(urls * 2), "url string")
    models = [
        fit_markov_model(urls_df, scratch, 2, min_count) for min_count in (2, 160)
    ]

    counts = Counter(
        ngram[i:] for url in urls * 2 for ngram in trigrams(url) for i in range(3)
    )
    for model, min_count in zip(models, (2, 160)):
        retained_ngrams = {
            row.context + next_char
            for row in model.contexts.collect()
            for next_char in row.shares
        }
        assert retained_ngrams == {
            ngram for ngram, count in counts.items() if count >= min_count
        }

    contexts = "\x02\x02", "ab", "😀😀", "zb"
    ngrams = [context + character for context in contexts for character in "ab😀z\x03"]
    ngrams_df = make_dataframe(spark, zip(ngrams), "gram string")
    full_probs, pruned_probs = (
        dict(model.probabilities(ngrams_df).collect()) for model in models
    )
    assert all(
        math.isclose(full_probs[ngram], witten_bell_probability(urls * 2, ngram))
        for ngram in ngrams
    )
    for context in contexts:
        observed_mass = sum(
            pruned_probs[context + character] for character in "ab😀\x03"
        )
        assert observed_mass + (0x110000 - 4) * pruned_probs[
            context + "z"
        ] == pytest.approx(1)


@pytest.mark.usefixtures("as_if_large")
def test_computes_mean_character_log_likelihood_ratio_per_row(spark, scratch):
    allowed_urls = ["abab", "aab", ""] * 2
    blocked_urls = ["b😀b", "bba"] * 2
    training_dfs = (
        make_dataframe(spark, zip(urls), "url string")
        for urls in (allowed_urls, blocked_urls)
    )
    model = UrlModel(*(fit_markov_model(df, scratch, 2, 2) for df in training_dfs))
    urls = ["ababab", "ababab", "b😀bz", "", None]
    actual = (
        model.with_log_ratio(pages(spark, urls), scratch).orderBy("page_id").collect()
    )

    assert [row.url for row in actual] == urls
    for row in actual:
        ratios = [
            witten_bell_probability(blocked_urls, ngram)
            / witten_bell_probability(allowed_urls, ngram)
            for ngram in trigrams(row.url or "")
        ]
        assert math.isclose(row.log_ratio, fmean(map(math.log, ratios)))


@pytest.mark.parametrize(
    "urls", [[], ["http://a.net/", None], ["http://a.org/", "http://a.net/"]]
)
def test_allows_all_urls_when_there_are_no_blocked_examples(spark, scratch, urls):
    result_df = classify_urls(pages(spark, urls), URL_RULES, scratch)
    assert collect_sorted_rows(result_df, "verdict") == [("allow",)] * len(urls)
