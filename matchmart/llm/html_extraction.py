"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags negative ones, and a linear scan finds the contiguous region
with the highest sum. See Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation" (WWW 2009). Weights are fitted on labelled pages: a word feature's weight
is the fraction of its occurrences inside the labelled region, and a tag feature's penalty is
proportional to the fraction outside it.

Pages with article markup are labelled automatically, so a crawl needs no manual labels. Each
labelled page is also counted with that markup ignored, to fit the weights for pages without it.

Each row is parsed in full and independently, regardless of id and url. Null HTML yields empty text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from matchmart.llm.frames import sanitize_text
from matchmart.llm.markup import BLOCK_ELEMENTS, Page, Token

WORD = "word"
LINK_WORD = "link word"
FURNITURE = "furniture"
OTHER_TAG = "other tag"
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
Feature = tuple[str, str]

# Tags typically found in body text.
TEXT_TAGS = set(
    """a abbr b blockquote br cite code dd dl dt em figcaption figure h1 h2 h3 h4 h5 h6 i img li
    mark ol p pre q s small span strong sub sup td th tr u ul""".split()
)
# Penalty, measured in words, for a tag that never appears in the main content.
TAG_COST = 5.0
# Prior probability that an occurrence of a feature is in the main content.
ZONE_PRIORS = {INSIDE: 1 - 1e-6, OUTSIDE: 1e-6}
UNMARKED_PRIORS = {WORD: 0.9, LINK_WORD: 0.1, FURNITURE: 0.1} | dict.fromkeys(
    TEXT_TAGS, 0.95
)
OTHER_PRIOR = 0.3
PRIOR_COUNT = 5
LABELLED_PAGES = 5_000
# Eight digits already exceed the largest code point, and Python won't parse thousands of digits.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _extract_features(
    page: Page, use_article_markup: bool
) -> Iterator[tuple[Token, Feature, int]]:
    """Yield (token, feature, count) tuples. A contiguous run of boilerplate counts as one tag."""
    prev_in_boilerplate = False
    for token in page.tokens:
        element, zone = token.element, UNMARKED
        if use_article_markup:
            zone = INSIDE if page.is_marked_content(element) else OUTSIDE
        if element.in_furniture:
            if not prev_in_boilerplate:
                yield token, (zone, FURNITURE), 1
        elif token.tag is None:
            word_count = len(page.html[token.start : token.end].split())
            yield token, (zone, LINK_WORD if element.in_link else WORD), word_count
        else:
            is_known_tag = token.tag in TEXT_TAGS or token.tag in BLOCK_ELEMENTS
            yield token, (zone, token.tag if is_known_tag else OTHER_TAG), 1
        prev_in_boilerplate = element.in_furniture


def _compute_weight(
    feature: Feature, content_count: int = 0, total_count: int = 0
) -> float:
    zone, kind = feature
    prior = ZONE_PRIORS.get(zone) or UNMARKED_PRIORS.get(kind, OTHER_PRIOR)
    content_prob = (content_count + PRIOR_COUNT * prior) / (total_count + PRIOR_COUNT)
    return content_prob if kind in (WORD, LINK_WORD) else -TAG_COST * (1 - content_prob)


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice of ``scores``, or an empty slice if none is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _unescape_html(text: str) -> str:
    return unescape(DECIMAL_REFERENCE.sub(r"&#\1", text))


def main_text(html: str, weights: Mapping[Feature, float]) -> str:
    """Return the text of a page's highest-scoring region, excluding any boilerplate within it."""
    page = Page(html)
    token_features = list(_extract_features(page, page.is_marked))
    scores = [
        (weights.get(feature) or _compute_weight(feature)) * count
        for _, feature, count in token_features
    ]
    parts = []
    for token, _, _ in token_features[find_max_subarray(scores)]:
        if token.tag is None:
            parts.append(_unescape_html(html[token.start : token.end]))
        elif token.tag in BLOCK_ELEMENTS or token.tag == "br":
            parts.append(" ")
    return " ".join("".join(parts).split())


def label_marked_pages(pages: DataFrame, max_pages: int = LABELLED_PAGES) -> DataFrame:
    """Sample about ``max_pages`` pages and label the content region of those with article markup."""

    @arrow_udf("content_start long, content_end long")
    def find_content_region(htmls: pa.Array) -> pa.Array:
        regions = []
        for page in (Page(html.as_py()) for html in htmls):
            content_tokens = [
                token for token in page.tokens if page.is_marked_content(token.element)
            ]
            regions.append(
                (content_tokens[0].start, content_tokens[-1].end)
                if page.is_marked
                else (None, None)
            )
        return pa.array(
            regions, pa.struct({"content_start": "i8", "content_end": "i8"})
        )

    stride = max(1, math.ceil(pages.count() / max_pages))
    htmls = pages.select(sanitize_text("html").alias("html"))
    sample = htmls.filter(pmod(xxhash64("html"), lit(stride)) == 0)
    return sample.select("html", find_content_region("html").alias("region")).select(
        "html", "region.*"
    )


def fit_weights(labelled_pages: DataFrame) -> dict[Feature, float]:
    """Fit feature weights from ``html`` and its ``content_start``/``content_end`` code point offsets.

    Rows containing a null are ignored. There are fewer than 200 features for any number of pages.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts = Counter()
        content_counts = Counter()
        for batch in batches:
            for html, start, end in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if None in (html, start, end):
                    continue
                page = Page(html)
                for use_article_markup in {False, page.is_marked}:
                    for token, feature, count in _extract_features(
                        page, use_article_markup
                    ):
                        total_counts[feature] += count
                        content_counts[feature] += count * (
                            start < token.end and token.start < end
                        )
        if rows := [
            (*feature, content_counts[feature], count)
            for feature, count in total_counts.items()
        ]:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["zone", "kind", "inside", "seen"]
            )

    pages = labelled_pages.select(
        make_valid_utf8("html"), "content_start", "content_end"
    )
    counts = pages.mapInArrow(
        count_features, "zone string, kind string, inside long, seen long"
    )
    sums = counts.groupBy("zone", "kind").sum("inside", "seen").collect()
    return {
        (zone, kind): _compute_weight((zone, kind), content_count, total_count)
        for zone, kind, content_count, total_count in sums
    }


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Return page_id, url, single-line ``text`` and n_chars (in code points) for each input row."""

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), weights) for html in htmls), pa.string()
        )

    texts = pages.select(
        "page_id", "url", extract_text(sanitize_text("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
