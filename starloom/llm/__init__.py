"""Jobs that turn raw documents into training data: cleaning, de-duplication, tokens and search."""
