"""Text and embedding operators for preparing language-model training data.

Each module holds one operator over plain DataFrames; :mod:`gridstat.llm.jobs`
applies them to the stored ``documents``, ``embeddings``, ``benchmark`` and
``labels`` tables.  Spark partitions and shuffles the work; inside a task the
text is processed in Arrow batches with numpy.
"""
