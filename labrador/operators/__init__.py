"""Domain jobs as DataFrame-to-DataFrame functions: controls, design, roster, ingest,
validation, mapping, duplicates and corrections, slots and repeats, load cells,
re-queueing, reports and toxicity grading."""
