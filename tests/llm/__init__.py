"""Tests for the training-data operators. All texts, chats, labels and URLs are synthetic."""
