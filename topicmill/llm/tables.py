"""Auxiliary table definitions for a document corpus."""

from topicmill.sources.tables import Table

LABELS = Table("labels", "doc_id bigint, quality int", ("doc_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", ("item_id",))
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)
EMBEDDINGS = Table(
    "embeddings", "vec_id bigint, embedding array<float>, label int", ("vec_id",)
)
