"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. Each tag and text block is a token, identified by its role in the page. Its occurrence vector holds its count on each
   of the host's pages. The vector is fingerprinted as count-weighted sums of page hashes, which allows partial
   aggregation and avoids collecting a host's pages in a single task.
2. Tokens with the same vector form an equivalence class. Large, frequent classes come from the template. Pages with a
   class that is rare on their host form a separate layout, and are reprocessed as if they were the host's only pages.
3. On each page, classes that are correctly ordered and nested are valid, and together form its template. The blocks
   between their tokens fill the template's slots.
4. The article is the template region whose slots contain the most text across the host. Slots marked up as menus,
   adverts, comments or other boilerplate are excluded.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cordonlens.llm.batches import split_batches
from cordonlens.llm.frames import (
    Materializer,
    join_skewed_lookup,
    store,
    temporary_tables,
    text_bytes,
    unique_column_name,
    usually_small,
)
from cordonlens.llm.html_article import Template, TemplateToken, extract_article_blocks
from cordonlens.llm.html_pages import Page
from cordonlens.llm.url_filter import url_host
from cordonlens.runtime import union_all

_BATCH_BYTES = 4 << 20
_TOKEN_STAT_COLUMNS = ("pages", "sum_a", "sum_b", "places", "chars")


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for template inference.

    A class needs at least `min_tokens` tokens, and must occur on at least two distinct pages and `min_share` of its
    host's pages. Repeated text inside an article may be coincidental, so it is only removed if it occurs on at least
    `sure_pages` pages. A class on that many pages but below `min_share` defines a child layout with its own template.
    """

    min_tokens: int = 2
    min_share: float = 0.1
    sure_pages: int = 5


def infer_templates(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the large, frequent `classes` (`pages` and ordered `tokens`) of each `host` and `layout` that has any.

    The root layout is named after its host, and each child layout appends a slash and a number. Row size is bounded by
    the layout's mean token count per page divided by `min_share`.
    """
    with temporary_tables(pages.sparkSession) as materialize:
        templates, _ = _infer_layouts(pages, config, url_col, html_col, materialize)
        return store(templates.select(_host_of_layout(), "layout", "classes"))


def extract_main_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add `text` (the article text) and `template_tokens` (the number of page tokens that match the template).

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null or empty HTML, or a page without an article, yields empty text; malformed HTML is parsed on a best-effort
    basis. A page with no host, or that is its host's only distinct page, has no template, so all its blocks are slots.
    """
    with temporary_tables(pages.sparkSession) as materialize:
        templates, reassignments = _infer_layouts(
            pages, config, url_col, html_col, materialize
        )
        layouts = store(
            reassignments.groupBy(_host_of_layout(), "page").agg(
                F.max("inner").alias("layout")
            )
        )
        templates = store(_with_ancestor_templates(templates, layouts))

    @F.arrow_udf("text string, template_tokens long")
    def extract_articles(html_docs: pa.Array, hierarchy_json: pa.Array) -> pa.Array:
        encoded = hierarchy_json.fill_null("[]").dictionary_encode()
        hierarchies = [
            [_build_template(level["classes"]) for level in json.loads(payload)]
            for payload in encoded.dictionary.to_pylist()
        ]
        texts, template_token_counts = [], []
        for html, index in zip(html_docs, encoded.indices.to_pylist(), strict=True):
            page = Page(html.as_py().decode(errors="replace"))
            template = _resolve_page_template(page, hierarchies[index])
            texts.append(
                " ".join(
                    block.text
                    for block in extract_article_blocks(
                        page, template, config.sure_pages
                    )
                )
            )
            template_token_counts.append(
                sum(token in template for token in page.tokens)
            )
        columns = [
            pa.array(texts, pa.string()),
            pa.array(template_token_counts, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "template_tokens"])

    def build_outputs(match: Column) -> dict[str, Column]:
        article = extract_articles(text_bytes(html_col), match["nest"])
        return {"text": article["text"], "template_tokens": article["template_tokens"]}

    host = url_host(F.col(url_col))
    layout_col = unique_column_name(pages, "layout")
    if layouts.isEmpty():
        return join_skewed_lookup(pages, templates, {"layout": host}, build_outputs)
    keys = {"host": host, "page": F.xxhash64(text_bytes(html_col))}
    layout_pages = join_skewed_lookup(
        pages,
        layouts,
        keys,
        lambda match: {layout_col: F.coalesce(match["layout"], host)},
    )
    return join_skewed_lookup(
        layout_pages, templates, {"layout": F.col(layout_col)}, build_outputs
    ).drop(layout_col)


def _infer_layouts(
    pages: DataFrame,
    config: TemplateConfig,
    url_col: str,
    html_col: str,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the `classes` of each `layout`, and every reassignment of a `page` from a `layout` to a child (`inner`).

    A page is reassigned by the most frequent of its rare classes. A child layout has less than `min_share` of its
    parent's pages, so the number of iterations is logarithmic in the page count of the largest host.
    """

    @F.arrow_udf("array<long>")
    def extract_end_tags(html_docs: pa.Array) -> pa.Array:
        parsed = (Page(html.as_py().decode(errors="replace")) for html in html_docs)
        return pa.array(
            [list({token for token in page.tokens if token < 0}) for page in parsed],
            pa.list_(pa.int64()),
        )

    layout_pages = pages.select(
        url_host(F.col(url_col)).alias("layout"), text_bytes(html_col).alias("text")
    )
    layout_pages = layout_pages.where(F.col("layout") != "").withColumn(
        "page", F.xxhash64("text")
    )
    is_frequent = F.col("pages") >= config.min_share * F.col("count")
    is_rare = ~is_frequent & F.col("pages").between(
        config.sure_pages, F.col("count") - 1
    )
    classes_agg = F.sort_array(F.collect_list(F.struct("pages", "tokens"))).alias(
        "classes"
    )
    child_layout = F.concat_ws(
        "/", "layout", F.max(F.struct("pages", "token"))["token"]
    ).alias("inner")
    templates = []
    reassignments = [
        layout_pages.select("layout", "page", F.col("layout").alias("inner")).limit(0)
    ]
    while True:
        classes = materialize(
            _find_equivalence_classes(
                layout_pages, is_frequent | is_rare, config.min_tokens, materialize
            )
        )
        templates.append(classes.where(is_frequent).groupBy("layout").agg(classes_agg))
        markers = (
            usually_small(classes)
            .where(is_rare)
            .select("layout", "pages", F.array_min("tokens.token").alias("token"))
        )
        if markers.isEmpty():
            return union_all(templates), union_all(reassignments)
        candidate_pages = layout_pages.join(markers, "layout", "left_semi")
        tags = candidate_pages.select(
            "layout", "page", F.explode_outer(extract_end_tags("text")).alias("token")
        )
        reassignments.append(
            materialize(
                tags.join(markers, ["layout", "token"])
                .groupBy("layout", "page")
                .agg(child_layout)
            )
        )
        reassigned_pages = layout_pages.join(
            usually_small(reassignments[-1]), ["layout", "page"]
        )
        layout_pages = reassigned_pages.select(
            F.col("inner").alias("layout"), "text", "page"
        )


def _find_equivalence_classes(
    layout_pages: DataFrame,
    predicate: Column,
    min_tokens: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the large classes that satisfy `predicate` on their page count (`pages`) and their layout's (`count`)."""
    schema = ", ".join(
        [
            "layout string",
            *(
                f"{name} long"
                for name in ("token", *_TOKEN_STAT_COLUMNS, "least", "greatest")
            ),
        ]
    )
    token_stats = (
        layout_pages.select("layout", "text")
        .mapInArrow(_compute_token_stats, schema)
        .groupBy("layout", "token")
        .agg(
            *(F.sum(name).alias(name) for name in _TOKEN_STAT_COLUMNS),
            (F.min("least") < F.max("greatest")).alias("recurs"),
        )
    )
    page_counts = usually_small(materialize(layout_pages.groupBy("layout").count()))
    token_struct = F.struct(
        "places", "token", (F.col("chars") / F.col("pages")).alias("chars")
    )
    return (
        materialize(token_stats.where("recurs"))
        .join(page_counts, "layout")
        .where(predicate)
        .groupBy("layout", "count", "pages", "sum_a", "sum_b")
        .agg(F.sort_array(F.collect_list(token_struct)).alias("tokens"))
        .where(F.size("tokens") >= min_tokens)
        # Require an end tag (a negative token): repeated text with no markup of its own is a duplicated article.
        .where(F.exists("tokens", lambda token: token["token"] < 0))
    )


def _host_of_layout() -> Column:
    return F.substring_index("layout", "/", 1).alias("host")


def _with_ancestor_templates(templates: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each `layout` with its template hierarchy, from the host's template down to its own, as JSON in `nest`."""
    segments = F.split("layout", "/")
    ancestor = F.explode(
        F.transform(
            segments,
            lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/"),
        )
    )
    ancestors = (
        templates.select("layout")
        .union(layouts.select("layout"))
        .distinct()
        .withColumn("around", ancestor)
    )
    hierarchy = F.to_json(
        F.sort_array(F.collect_list(F.struct("around", "classes")))
    ).alias("nest")
    return (
        ancestors.join(templates.withColumnRenamed("layout", "around"), "around")
        .groupBy("layout")
        .agg(hierarchy)
    )


def _compute_token_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        rows, page_hashes = [], []
        for page_index, html in enumerate(batch["text"].to_pylist()):
            page = Page(html.decode(errors="replace"))
            chars: Counter = Counter()
            for block in page.blocks:
                chars[block.element.container.role] += block.unlinked
            counts = Counter(page.tokens).items()
            rows += [
                (page_index, token, count, pos, chars.get(token, 0))
                for pos, (token, count) in enumerate(counts)
            ]
            page_hashes.append(xxh3_64_intdigest(html) >> 16)
        page_index, token, count, pos, n_chars = (
            np.array(rows, np.int64).reshape(-1, 5).T.copy()
        )
        page_hash = np.array(page_hashes, np.int64)[page_index]
        stats = (
            np.ones_like(count),
            count * (page_hash >> 24),
            count * (page_hash & 0xFFFFFF),
            pos,
            n_chars,
        )
        table = pa.table(
            [batch["layout"].take(page_index), token, page_hash, *stats],
            ["layout", "token", "draw", *_TOKEN_STAT_COLUMNS],
        )
        aggregated = table.group_by(["layout", "token"], use_threads=False).aggregate(
            [
                *((name, "sum") for name in _TOKEN_STAT_COLUMNS),
                ("draw", "min"),
                ("draw", "max"),
            ]
        )
        yield from aggregated.rename_columns(
            ["layout", "token", *_TOKEN_STAT_COLUMNS, "least", "greatest"]
        ).to_batches()


def _build_template(classes: list[dict]) -> Template:
    return {
        token["token"]: TemplateToken(
            class_id,
            pos,
            len(token_class["tokens"]),
            token_class["pages"],
            token["chars"],
        )
        for class_id, token_class in enumerate(classes)
        for pos, token in enumerate(token_class["tokens"])
    }


def _resolve_page_template(page: Page, hierarchy: list[Template]) -> Template:
    """Merge valid classes across layouts, taking slot sizes from the innermost and page counts from the outermost."""
    template: dict[int, TemplateToken] = {}
    for layout_template in hierarchy:
        for token, entry in _filter_valid_classes(page.tokens, layout_template).items():
            template[token] = (
                entry._replace(pages=template[token].pages)
                if token in template
                else entry
            )
    return template


def _filter_valid_classes(tokens: list[int], layout_template: Template) -> Template:
    """Keep page tokens whose class always occurs complete, in order, and nested within one slot of other classes."""
    template = {
        token: layout_template[token] for token in tokens if token in layout_template
    }
    while True:
        open_classes: dict[int, int] = {}
        invalid_classes = set()
        for entry in (template[token] for token in tokens if token in template):
            if (
                entry.group in invalid_classes
                or open_classes.get(entry.group, 0) != entry.place
            ):
                invalid_classes.add(entry.group)
                open_classes.pop(entry.group, None)
                continue
            open_classes[entry.group] = entry.place + 1
            while next(reversed(open_classes)) != entry.group:
                invalid_classes.add(open_classes.popitem()[0])
            if entry.place + 1 == entry.size:
                del open_classes[entry.group]
        invalid_classes.update(open_classes)
        if not invalid_classes:
            return template
        template = {
            token: entry
            for token, entry in template.items()
            if entry.group not in invalid_classes
        }
