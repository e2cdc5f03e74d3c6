"""Streaming jobs that update cleaned tables, labels and scores as files arrive.

No job uses a watermark, because exports can arrive months late and late rows must not be dropped.
Each job matches its batch counterpart regardless of arrival order, batch boundaries or restarts.
"""
