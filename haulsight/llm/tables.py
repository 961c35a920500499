"""Input tables and schemas for the training corpus."""

from haulsight.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Human-annotated labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

# Evaluation items that must not leak into the training data.
BENCHMARK = Table("benchmark", "item_id bigint, text string")

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")

PAGES = Table("pages", "page_id bigint, url string, html string")
