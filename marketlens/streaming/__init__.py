"""Incremental maintenance of the wide order table and streaming monthly sales."""
