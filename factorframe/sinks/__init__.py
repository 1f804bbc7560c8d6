"""Writers: dense factor text in the trainer's layouts and headerless rating text."""
