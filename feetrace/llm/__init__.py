"""Operators that turn web pages and documents into training data for language models.

| Module            | What it does                                                          |
| ----------------- | --------------------------------------------------------------------- |
| `url_filters`     | Allows or blocks URLs by site rules and wildcard patterns             |
| `warc`            | Writes pages to reproducible web archives, and reads them back        |
| `extraction`      | Extracts a page's main content and removes boilerplate                |
| `quality`         | Filters out low-quality documents and predominantly low-quality hosts |
| `language_id`     | Detects each document's language                                      |
| `toxicity`        | Scores documents with a classifier trained on labelled data           |
| `language_model`  | Scores documents with an n-gram model trained on the same corpus      |
| `simhash`         | Clusters near-duplicate documents                                     |
| `decontamination` | Detects benchmark contamination in documents                          |
| `packing`         | Tokenizes documents and packs them into sequences of a fixed capacity |

`queries` applies each operator to a directory of tables. Nothing else in the library imports this
package, so it and its dependencies are optional in a deployment.

Each operator selects only the columns it needs, so extra columns never cause name collisions.
Document filters preserve all input columns. Texts are always read in full: task memory scales
with the longest single text, not with the size of the corpus.
"""
