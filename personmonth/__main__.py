from personmonth.cli import main

main()
