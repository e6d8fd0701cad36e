from postings_mart.cli import main

main()
