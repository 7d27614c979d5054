"""Structured Streaming jobs over message streams and landed files.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended. Sinks that several writes feed
(``foreachBatch``) write each micro-batch into its own ``batch_id=<n>``
folder with overwrite, so a retried batch replaces its earlier attempt
instead of adding to it.
"""
