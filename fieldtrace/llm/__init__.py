"""Text corpus preparation for language model training. Nothing else in the library imports this.

Documents are rows with `doc_id` and `text`; pages are rows with `page_id`, `url` and `html`.

Every operator follows two rules. First, extra input columns never affect it, whatever their names:
reports omit them, and operators that pass rows through preserve them, overwriting only their
documented output columns. Second, an empty input produces an empty result.
"""
