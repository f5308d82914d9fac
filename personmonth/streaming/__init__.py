"""Streaming queries that update stored tables as survey rows and API responses arrive.

None uses a watermark, because survey files can arrive years late and must still be processed. All
table updates are idempotent, so replaying a batch after a restart never loses or duplicates rows.
"""
