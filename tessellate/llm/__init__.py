"""Operators for preparing language-model training text: licence scans, language
identification, near and exact duplicate removal, URL rules, quality and toxicity
models, benchmark decontamination and sequence packing.

Each module holds one operator with its own interface; :mod:`tessellate.llm.queries`
applies them to the tables of a data folder."""
