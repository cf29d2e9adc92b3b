"""Preparation, profiling, classification and evaluation of racket-swing sensor data on Spark."""

from racketlab.workers import freeze_worker_gc

freeze_worker_gc()
