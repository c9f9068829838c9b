"""Imputation, validation and export of exams."""
