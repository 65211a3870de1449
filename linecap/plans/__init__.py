"""Registered queries: each takes ``(spark, folder)`` and returns a DataFrame
over the whole tables in the folder, plus the reference SQL that states many
of them."""
