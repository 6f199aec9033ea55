"""Models trained on annotated documents, editor labels and the fetch log."""
