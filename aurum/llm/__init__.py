"""Operations of a training-text pipeline: scoring, deduplication, cleaning and packing."""
