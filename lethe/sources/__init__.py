"""Where data lives: lake folders, file datasets with staged swaps, catalog tables with
safe replacement, and the file-system calls those swaps need."""
