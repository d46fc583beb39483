"""Operators that turn raw text, web archives and chats into language-model training data."""
