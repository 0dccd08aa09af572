"""Batch jobs that read a data folder and write named tables to an output folder, overwriting previous output."""
